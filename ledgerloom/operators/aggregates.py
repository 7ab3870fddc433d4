"""Grouped statistics, counts, frequency tables and histograms.

Every aggregation here is decomposable (count, sum, max, min, mean as sum and
count), so Spark runs a partial aggregate on each mapper and shuffles only one
row per group per task: hot keys are combined before they reach the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import words


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """One row with the number of rows; empty input gives 0."""
    return df.agg(F.count(F.lit(1)).alias(out))


def word_count(df: DataFrame, col: str = "value", word: str = "word", out: str = "n") -> DataFrame:
    """Occurrences of each whitespace-separated word (case and punctuation kept)."""
    return (
        df.select(F.explode(words(col)).alias(word))
        .groupBy(word)
        .agg(F.count(F.lit(1)).alias(out))
    )


def word_index(lines: DataFrame, folder: str) -> DataFrame:
    """``word, file_name, n`` occurrences there, and ``n_files``, the files that hold the word.

    Counts are written to ``folder`` first, so that a word found in every file is split when
    its number of files is joined to them.
    """
    from ledgerloom.session import stage

    counts = stage(lines.select("file_name", F.explode(words("value")).alias("word")).groupBy("word", "file_name")
                   .agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts")
    files = stage(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), f"{folder}/files")
    return counts.join(files, "word").select("word", "file_name", "n", "n_files")


def key_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Count, sum, max and min of ``value`` per key (NULL values ignored by sum/max/min)."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.sum(v).alias(f"{prefix}sum"),
        F.max(v).alias(f"{prefix}max"),
        F.min(v).alias(f"{prefix}min"),
    )


def profile_bands(df: DataFrame, value, low: float = 10, high: float = 50) -> DataFrame:
    """Counts of values ``<= low``, ``>= high`` and in between; one row, zeros when empty."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(
        F.count_if(v <= low).alias("n_low"),
        F.count_if(v >= high).alias("n_high"),
        F.count_if((v > low) & (v < high)).alias("n_between"),
    )


def frequency(df: DataFrame, keys: Sequence, out: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def frequency_above(df: DataFrame, col: str, threshold: float, out: str = "n") -> DataFrame:
    """Rows per value of ``col`` for values strictly above ``threshold``."""
    return frequency(df.where(F.col(col) > threshold), [col], out)


def frequency_where(
    df: DataFrame, key: str, allowed: Sequence, predicate: Column, out: str = "n"
) -> DataFrame:
    """Rows per ``key`` among rows with ``key`` in ``allowed`` that satisfy ``predicate``."""
    return frequency(df.where(F.col(key).isin(list(allowed)) & predicate), [key], out)


def frequency_with_leader(df: DataFrame, key: str, out: str = "n", flag: str = "is_leader") -> DataFrame:
    """Rows per key, with exactly one row flagged: the largest count, ties to the smallest key."""
    from ledgerloom.operators.ranking import flag_leader

    return flag_leader(frequency(df, [key], out), key, out, flag)


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor of ``num / den`` for integral columns (no float rounding)."""
    return (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")


def average_histogram(
    items: DataFrame, stats: DataFrame, on: str, sum_col: str = "sum", count_col: str = "n",
    bucket: str = "bucket", out: str = "n_items",
) -> DataFrame:
    """Items counted per whole-number part of their mean value.

    ``items`` holds distinct item keys, ``stats`` one row per key with an
    integral sum and a count (already aggregated, so the join is between two
    inputs of one row per key).  An item without values falls in bucket 0.
    """
    joined = items.join(stats, on, "left")
    mean_floor = F.when(
        F.coalesce(F.col(count_col), F.lit(0)) > 0,
        floor_div(F.col(sum_col).cast("long"), F.col(count_col).cast("long")).cast("int"),
    ).otherwise(F.lit(0))
    return joined.groupBy(mean_floor.alias(bucket)).agg(F.count(F.lit(1)).alias(out))


def histogram_quantile(
    hist: DataFrame, keys: Sequence[str], value: str, weight: str, q: float, out: str
) -> DataFrame:
    """Exact ``q`` quantile per group from a histogram ``(keys, value, weight)``.

    Returns the smallest value whose cumulative weight reaches ``ceil(q * n)``.
    Meant for low-cardinality values (ratings, scores): the raw rows are first
    reduced to one row per (group, value), so the window only sees that
    histogram, never the raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    with_cum = hist.select(
        *keys, value,
        F.sum(weight).over(w).alias("_cum"),
        F.sum(weight).over(total).alias("_n"),
    )
    target = F.ceil(F.lit(q) * F.col("_n"))
    return (
        with_cum.where(F.col("_cum") >= target)
        .groupBy(*keys)
        .agg(F.min(value).alias(out), F.first("_n").alias("_n"))
    )


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key by a stated total order (``dropDuplicates`` is arbitrary)."""
    from ledgerloom.operators.ranking import best_per_group

    payload = [c for c in df.columns if c not in keys]
    return best_per_group(df, keys, [(c, "asc") for c in order_by], payload)
