"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters.

* Distinct counts use Apache DataSketches.  Per key it is a theta sketch, which holds
  the 64-bit hashes themselves until it is full: groups of up to 4,096 distinct values
  come out exact, larger ones cost some 32 KB.  One count over a whole table takes an HLL
  sketch.  Both merge across partitions without shuffling the values.
* Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna summary);
  the answer is always one of the input values.
* Heavy hitters are counted with the partial aggregation of a frequency table,
  which reduces each key to one row per mapper before the shuffle however
  skewed it is, and then thresholded against the total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import fresh_dir, stage


def approx_distinct_per_key(
    df: DataFrame, keys: Sequence[str], value: str, out: str, count_col: str, lg_k: int = 12
) -> DataFrame:
    """Per key: exact row count and an estimate of distinct ``value``, exact up to 2 ** ``lg_k`` (never above the count)."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_k)).alias("_est"),
    )
    return agg.select(
        *keys, count_col,
        F.least(F.col("_est").cast("long"), F.col(count_col)).alias(out),
    )


def approx_distinct(df: DataFrame, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """One row: HLL estimate of the number of distinct ``value``."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("long").alias(out))


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], outs: Sequence[str],
    count_col: str | None = None, accuracy: int = 10_000,
) -> DataFrame:
    """Per group: approximate quantiles (rank error at most n / accuracy) and the row count."""
    pct = F.percentile_approx(value, list(qs), accuracy)
    aggs = [pct.alias("_q")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    res = df.groupBy(*keys).agg(*aggs)
    cols = [*keys] + ([count_col] if count_col else [])
    return res.select(*cols, *[F.col("_q")[i].alias(o) for i, o in enumerate(outs)])


def heavy_hitters(df: DataFrame, key: str, fraction: float, out: str) -> DataFrame:
    """Keys holding more than ``fraction`` of all rows, with their counts.

    The frequency table is built once, with map-side combining, and written; the
    total (a single number on the driver) and the answer are both read from it.
    """
    counts = stage(df.groupBy(key).agg(F.count(F.lit(1)).alias(out)), fresh_dir(df.sparkSession, "heavy_hitters"))
    total = counts.agg(F.sum(out).alias("n")).first()["n"] or 0
    return counts.where(F.col(out) > F.lit(fraction) * F.lit(total))
