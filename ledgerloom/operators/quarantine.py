"""Split parsed rows into accepted rows and rejected rows with a reason.

The reason is computed once per row as the first failing check; rows with no
failing check are accepted.  ``publish_split`` writes both outcomes in one pass
over the input (a single write) and reads them back by their reason, so
the input is scanned and parsed once however many outputs are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check that fails (a NULL check counts as failed), else NULL."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = (F.when if expr is None else expr.when)(failed, F.lit(name))
    return expr


def publish_split(
    spark: SparkSession, tagged: DataFrame, reason_col: str, path: str
) -> tuple[DataFrame, DataFrame, dict]:
    """Write ``tagged`` once and split it into accepted and rejected rows.

    Returns the accepted rows (without the reason), the rejected rows (with it)
    and the counts ``read``, ``accepted``, ``rejected`` observed during the write.
    """
    obs = Observation("split_counts")
    staged = tagged.observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col(reason_col).isNull()).alias("accepted"),
        F.count_if(F.col(reason_col).isNotNull()).alias("rejected"),
    )
    # Not partitioned by outcome: Spark would sort all rows of a task for that.
    staged.write.mode("errorifexists").parquet(path)
    counts = dict(obs.get)
    back = spark.read.schema(tagged.schema).parquet(path)
    accepted = back.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = back.where(F.col(reason_col).isNotNull())
    return accepted, rejected, counts
