"""Sparse keyed records as long-form cells, and change merging.

A cell table has one row per live cell: ``row_key, family, qualifier, value,
seq`` (``seq`` is the version of the put that wrote it).  A change log adds
``op``: ``put``, ``delete_cell`` or ``delete_family`` (qualifier NULL).

The merge rule is order-free.  A cell's latest put is its put with the largest
``seq`` (ties to the greater value); the cell is live unless a cell delete, or
a family delete of its row and family, has ``seq`` at least that put's.  Only
three maxima per key matter - the latest put per cell, the largest cell delete
per cell and the largest family delete per (row, family) - so the state of a
table is one table of those maxima (``CellState``), and merging a batch is a
union followed by a grouped maximum: commutative, associative and idempotent.  Batches may arrive in any order, any number of
times, and a delete never lets an older value come back.  Every step is a
keyed aggregation or a keyed left join, so a hot row is combined on the
mappers and no row's cells are ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.timeline import by_length, nearest

CELL_KEY = ["row_key", "family", "qualifier"]
FAMILY_KEY = ["row_key", "family"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "seq"]


def rows_to_cells(
    df: DataFrame, key: Column, mapping: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Bulk-load rows as cells: ``mapping`` is ``{source column: (family, qualifier)}``.

    NULL fields make no cell; values are kept exactly (no trimming).
    """
    entries = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(src).cast("string").alias("value"))
        for src, (fam, qual) in mapping.items()
    ]
    cells = df.select(key.cast("string").alias("row_key"), F.explode(F.array(*entries)).alias("_c"))
    return cells.select("row_key", "_c.family", "_c.qualifier", "_c.value").where(F.col("value").isNotNull())


def latest_puts(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Latest put per cell among puts to the declared families."""
    puts = changes.where((F.col("op") == "put") & F.col("family").isin(list(families)))
    agg = puts.groupBy(*CELL_KEY).agg(F.max(F.struct("seq", "value")).alias("_p"))
    return agg.select(*CELL_KEY, F.col("_p.value").alias("value"), F.col("_p.seq").alias("seq"))


def delete_cells(marks: DataFrame) -> DataFrame:
    """Latest puts less those named by a cell delete with ``seq`` at least the put's.

    ``marks`` has the columns of ``CellState.marks``, so one aggregation of the
    change log serves puts and deletes.
    """
    kept = F.col("cell_del").isNull() | (F.col("put.seq") > F.col("cell_del"))
    return marks.where(F.col("put").isNotNull() & kept).select(
        *CELL_KEY, F.col("put.value").alias("value"), F.col("put.seq").alias("seq"))


def delete_families(cells: DataFrame, marks: DataFrame) -> DataFrame:
    """Drop a row's cells of a family named by a family delete with ``seq`` at least the cell's."""
    deletes = marks.where(F.col("fam_del").isNotNull()).groupBy(*FAMILY_KEY).agg(F.max("fam_del").alias("del_seq"))
    return (cells.join(deletes, FAMILY_KEY, "left")
            .where(F.col("del_seq").isNull() | (F.col("seq") > F.col("del_seq"))).select(*CELL_COLUMNS))


def undeclared_changes(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Changes that name a family outside the declared ones."""
    return changes.where(~F.col("family").isin(list(families)) | F.col("family").isNull())


@dataclass
class CellState:
    """Mergeable state of a keyed table, kept as one table of marks.

    One row per cell key ``(row_key, family, qualifier)`` with ``put`` (the
    latest put as a struct of ``seq`` and ``value``), ``cell_del`` (largest cell
    delete) and ``fam_del`` (largest family delete, on rows whose qualifier is
    NULL).  Merging states is a union and a grouped maximum of each column.
    """

    marks: DataFrame

    @staticmethod
    def from_changes(changes: DataFrame, families: Sequence[str]) -> CellState:
        """State of a change log: one keyed aggregation of the declared families' changes."""
        declared = changes.where(F.col("family").isin(list(families)))
        op = F.col("op")
        return CellState(declared.groupBy(*CELL_KEY).agg(
            F.max(F.when(op == "put", F.struct("seq", "value"))).alias("put"),
            F.max(F.when(op == "delete_cell", F.col("seq"))).alias("cell_del"),
            F.max(F.when(op == "delete_family", F.col("seq"))).alias("fam_del"),
        ))

    @staticmethod
    def combine(states: Sequence[CellState]) -> CellState:
        """Merge any number of states with one aggregation."""
        union = states[0].marks
        for st in states[1:]:
            union = union.unionByName(st.marks)
        return CellState(union.groupBy(*CELL_KEY).agg(
            F.max("put").alias("put"), F.max("cell_del").alias("cell_del"), F.max("fam_del").alias("fam_del"),
        ))

    def merge(self, other: CellState) -> CellState:
        return CellState.combine([self, other])

    def live(self) -> DataFrame:
        """The live cells: latest puts not covered by a newer-or-equal delete.

        Reads the marks twice; write a state made from a long change log first.
        """
        return delete_families(delete_cells(self.marks), self.marks)

    def write(self, path: str) -> None:
        self.marks.write.mode("overwrite").parquet(f"{path}/marks")

    @staticmethod
    def read(spark: SparkSession, path: str) -> CellState:
        return CellState(spark.read.parquet(f"{path}/marks"))


def live_cells(changes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Apply a whole change log to an empty table."""
    return CellState.from_changes(changes, families).live()


# Versions of a cell are looked up within stretches of 30 days of epoch milliseconds.
HISTORY_SPAN = 30 * 86_400_000


def cell_history(changes: DataFrame, families: Sequence[str], span: int = HISTORY_SPAN) -> DataFrame:
    """Every version that a cell ever had, with the ``seq`` it was live from and to.

    Returns ``CELL_KEY``, ``value``, ``valid_from``, ``valid_to`` (NULL while live) and ``ended_by``
    (``put`` or ``delete``).  The cells live at any ``seq`` are the rows with ``valid_from`` at or
    before it and ``valid_to`` NULL or after it.  Of several puts at one ``seq`` the greatest value
    counts; a version deleted at its own ``seq`` never lived.

    A task takes all changes of a row, unless there are very many: those are cut into stretches of ``span``.
    """
    short, long = by_length(changes.where(F.col("family").isin(list(families))), ["row_key"])
    return _versions(short, None).unionByName(_versions(long, span))


def _versions(declared: DataFrame, span: int | None) -> DataFrame:
    """``cell_history`` of changes to declared families, looked up within stretches of ``span``."""
    op, whole = F.col("op"), F.col("op") == "delete_family"
    events = declared.where(op.isin("put", "delete_cell", "delete_family")).groupBy(
        *FAMILY_KEY, F.when(~whole, F.col("qualifier")).alias("qualifier"), "seq", whole.alias("whole")).agg(
        F.max(F.when(op == "put", F.struct("value"))).alias("put"), F.max(op == "delete_cell").alias("cleared"))
    events = nearest(events, FAMILY_KEY, "seq", {"family_end": F.when(F.col("whole"), F.col("seq"))}, span, ahead=True)
    events = nearest(events.where("NOT whole"), CELL_KEY, "seq",
                     {"next": F.col("seq"), "next_cleared": F.when(F.col("cleared"), F.col("seq"))}, span, ahead=True, same=False)
    end = F.least("next", "family_end")
    ended_by = F.when(F.coalesce((end == F.col("next_cleared")) | (end == F.col("family_end")), F.lit(False)), "delete").otherwise("put")
    return events.where("put IS NOT NULL AND NOT cleared AND (family_end IS NULL OR family_end > seq)").select(
        *CELL_KEY, F.col("put.value").alias("value"), F.col("seq").alias("valid_from"), end.alias("valid_to"),
        F.when(end.isNotNull(), ended_by).alias("ended_by"))


def cells_to_rows(cells: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with a column per ``(family, qualifier)``; absent cells NULL.

    The column list is explicit, so this is a single grouped aggregation with
    one conditional maximum per column (no pass to discover pivot values).
    """
    aggs = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return cells.groupBy("row_key").agg(*aggs)


def lookup_rows(
    cells: DataFrame, keys: DataFrame, columns: Mapping[str, tuple[str, str]], max_keys: int = 1_000_000
) -> DataFrame:
    """Requested row keys, present or not, with the named cells (NULL when absent).

    ``keys`` is a list of requested keys; when it is small (checked by a count)
    it is broadcast to filter the cells before the row assembly.
    """
    from ledgerloom.operators.joins import broadcast_if_small

    requested = broadcast_if_small(keys.select("row_key").distinct(), max_keys)
    wanted = cells.join(requested, "row_key", "left_semi")
    rows = cells_to_rows(wanted, columns)
    return keys.select("row_key").join(rows, "row_key", "left")


def scan_cells(cells: DataFrame) -> DataFrame:
    """Cells in byte order of row key, family, qualifier."""
    return cells.orderBy(*CELL_KEY)
