"""Equi-joins of facts to dimensions, and joins of aggregates.

Strategy is left to Catalyst with adaptive execution on: a side whose shuffle
output is measured under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is
broadcast at run time, anything larger stays a sort-merge join, and adaptive
skew handling splits a hot key's partition.  It can do that only if both sides
are plain tables: write a side made by a grouping first
(``ledgerloom.session.stage``).  ``strategy='broadcast'`` forces a
broadcast only after counting the side against ``max_broadcast_rows``; past the
bound the join falls back to the shuffle plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` of data.

    The check is one aggregation over at most ``max_rows + 1`` rows of the
    (usually small, already reduced) side: its row count and the size of its
    rows written as JSON, an upper estimate of what each executor would hold.
    """
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0)).alias("b"),
    ).first()
    return F.broadcast(df) if probe["n"] <= max_rows and probe["b"] <= max_bytes else df


def enrich(
    fact: DataFrame, dim: DataFrame, on: str | Sequence[str], strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join: every fact row once, with the dimension's columns or NULLs.

    ``dim`` must be unique on ``on`` (reduce it with ``one_per_key`` first),
    otherwise fact rows would multiply.  ``strategy`` is ``'auto'`` (Catalyst and
    adaptive execution decide), ``'merge'`` (sort-merge join hint) or
    ``'broadcast'`` (size-checked broadcast of ``dim``).
    """
    if strategy == "merge":
        dim = dim.hint("merge")
    elif strategy == "broadcast":
        dim = broadcast_if_small(dim, max_broadcast_rows)
    return fact.join(dim, on, "left")


def decode(
    df: DataFrame, code_col: str, lookup: DataFrame, lookup_code: str, value_col: str,
    out: str | None = None, max_lookup_rows: int = 100_000,
) -> DataFrame:
    """Attach a code's description from a small lookup unique on its code."""
    small = lookup.select(F.col(lookup_code).alias("_code"), F.col(value_col).alias(out or value_col))
    small = broadcast_if_small(small, max_lookup_rows)
    return df.join(small, df[code_col] == small["_code"], "left").drop("_code")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], select: Sequence[str]) -> DataFrame:
    """Inner join with a projection; unmatched rows of either side vanish."""
    return left.join(right, on, "inner").select(*select)


def dimension_totals(
    dim: DataFrame, fact: DataFrame, on: str, amount: str, total: str = "total", count: str = "n"
) -> DataFrame:
    """Per key of either side: the dimension's columns, fact row count and amount total.

    Facts are aggregated first (one row per key leaves each mapper), then a full
    outer join keeps keys present on only one side; missing totals become 0.
    """
    sums = fact.groupBy(on).agg(F.count(F.lit(1)).alias(count), F.sum(amount).alias(total))
    joined = dim.join(sums, on, "full")
    zero = F.lit(0).cast(sums.schema[total].dataType)
    return joined.withColumn(count, F.coalesce(F.col(count), F.lit(0).cast("long"))).withColumn(
        total, F.coalesce(F.col(total), zero)
    )


def attach_average(
    items: DataFrame, ratings: DataFrame, on: str, value: str, prefix: str = ""
) -> DataFrame:
    """Items with the count, sum and mean of their values; items without values stay.

    Values of unknown items drop out.  The values are aggregated before the
    join, so the join sees one row per key on each side.
    """
    stats = ratings.where(F.col(value).isNotNull()).groupBy(on).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.sum(value).alias(f"{prefix}sum"),
        F.avg(value).alias(f"{prefix}mean"),
    )
    joined = items.join(stats, on, "left")
    return joined.withColumn(f"{prefix}n", F.coalesce(F.col(f"{prefix}n"), F.lit(0).cast("long")))
