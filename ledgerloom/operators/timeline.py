"""The nearest earlier or later value of a key, for rows placed on a line of whole numbers.

A window over a whole key would sort all its rows in one task, however many there are.  Here the
line is cut into spans of a fixed length: rows look around inside their span, and a table with
one row for each key and span carries values from one span to the next.

Most keys have few rows, though, and need neither spans nor that table: ``by_length`` tells them apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import spread

# So many rows of one key add little to a task.
LONGEST_KEY = 50_000
KEY_HASHES = 1 << 20


def by_length(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: the rows of short keys, dealt out so that a key is in one task, and those of long keys.

    A short key has ``LONGEST_KEY`` rows at most.  Rows are counted by a hash of their key, so at
    most ``KEY_HASHES`` numbers reach the driver; a short key with the hash of a long one goes with it.
    """
    key_hash = F.xxhash64(*keys).bitwiseAND(F.lit(KEY_HASHES - 1))
    n_rows, long = df.groupBy(key_hash.alias("key_hash")).agg(F.count("*").alias("n")).agg(
        F.sum("n"), F.collect_list(F.when(F.col("n") > LONGEST_KEY, F.col("key_hash")))).first()
    is_long = key_hash.isin(long) if long else F.lit(False)
    return spread(df.where(~is_long), n_rows or 0, *keys), df.where(is_long)


def nearest(
    df: DataFrame, keys: Sequence[str], at: str, values: Mapping[str, Column], span: int | None,
    ahead: bool = False, same: bool = True,
) -> DataFrame:
    """``df`` with, for each of ``values``, the last one that isn't NULL before a row of its key.

    ``ahead`` looks for the first one after the row instead.  Values at the row's own place count
    unless ``same`` is false.  ``at`` is a BIGINT column; at one place a key should have one
    value at most, otherwise any of them is taken.  NULL keys are equal.  ``df`` is read twice.

    Without a ``span`` a task sorts all rows of a key, and ``df`` is read once: for short keys.
    """
    place, order = F.col(at), F.desc if ahead else F.asc
    if span is None:
        near = Window.partitionBy(*keys).orderBy(order(at)).rangeBetween(Window.unboundedPreceding, 0 if same else -1)
        last = lambda v: F.last(v, ignorenulls=True).over(near)
        # Rows without a place sort first, but are not earlier than others.
        earlier = lambda v: F.when(place.isNotNull(), last(F.when(place.isNotNull(), v))).otherwise(last(v))
        return df.select("*", *((last if ahead else earlier)(v).alias(name) for name, v in values.items()))
    rows = df.withColumn("_span", F.expr(f"`{at}` div {span}L"))
    near = Window.partitionBy(*keys, "_span").orderBy(order(at)).rangeBetween(Window.unboundedPreceding, 0 if same else -1)
    edge = F.min_by if ahead else F.max_by
    spans = rows.groupBy(*keys, "_span").agg(*(edge(v, F.when(v.isNotNull(), place)).alias(name) for name, v in values.items()))
    earlier = Window.partitionBy(*keys).orderBy(order("_span")).rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(
        *(F.col(k).alias(f"_key_{k}") for k in [*keys, "_span"]),
        *(F.last(name, ignorenulls=True).over(earlier).alias(f"_from_{name}") for name in values))
    found = rows.select("*", *(F.last(v, ignorenulls=True).over(near).alias(f"_near_{name}") for name, v in values.items()))
    on = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in [*keys, "_span"]])
    return found.join(carried, on, "left").select(
        *df.columns, *(F.coalesce(f"_near_{name}", f"_from_{name}").alias(name) for name in values))
