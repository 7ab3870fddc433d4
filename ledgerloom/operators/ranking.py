"""Winners, top-k and ordered output.

``best_per_group`` picks one row per group as an aggregate of a struct whose
fields are the ordering keys followed by the payload.  That keeps the work an
aggregation with a map-side partial step: a group holding a third of all rows
is reduced on every mapper before the shuffle instead of being sorted in one
task, as a window over the group would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _descending_key(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast("long")
    if isinstance(dtype, T.LongType):
        return -c.cast("decimal(20,0)")
    return -c


def best_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]], payload: Sequence[str]
) -> DataFrame:
    """One row per group: the first by ``order`` (``[(col, 'asc'|'desc'), ...]``).

    Descending keys must be numeric; NULLs sort last for descending keys and
    first for ascending ones, as in SQL.  The result has the group keys, the
    ordering columns and the payload columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    names: list[str] = []
    for i, (name, direction) in enumerate(order):
        if direction == "desc":
            if not isinstance(types[name], _NUMERIC):
                raise ValueError(f"descending key {name} must be numeric")
            fields.append(F.col(name).isNull().alias(f"_n{i}"))
            fields.append(_descending_key(F.col(name), types[name]).alias(f"_k{i}"))
        else:
            fields.append(F.col(name).alias(f"_k{i}"))
    for c in dict.fromkeys([n for n, _ in order] + list(payload)):
        fields.append(F.col(c).alias(f"_v_{c}"))
        names.append(c)
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in names])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked ``1..n`` within each group by a window (``row_number``).

    Catalyst adds a ``WindowGroupLimit`` before the shuffle, so each mapper sends
    at most ``n`` rows per group.  Use ``best_per_group`` when ``n`` is 1 and the
    ordering allows it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    The limit runs as ``TakeOrderedAndProject`` (a per-partition top-n, then a
    merge of at most ``n`` rows per partition); the rank is numbered on those
    ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """The most frequent key and its count; ties go to the smallest key; empty in, empty out."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(1)


def flag_leader(counts: DataFrame, key: str, count_col: str, flag: str = "is_leader") -> DataFrame:
    """Mark exactly one row: the largest count, ties to the smallest key.

    The leader is found with a global aggregate (one row), then joined back by
    broadcast; its size is one row by construction.
    """
    leader = counts.agg(
        F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(key).alias("k"))).alias("m")
    ).select(F.col("m.k").alias("_leader"))
    joined = counts.join(F.broadcast(leader), counts[key] == leader["_leader"], "left")
    return joined.withColumn(flag, F.col("_leader").isNotNull()).drop("_leader")


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total order by the keys in byte order of their text (range-partitioned sort)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def in_input_order(lines: DataFrame) -> DataFrame:
    """Lines of a line table back in file order: file name (byte order), then line number."""
    return lines.orderBy(F.col("file_name").asc(), F.col("line_no").asc())


def take_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows; with ``order_by`` the same ``n`` rows on every run."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
