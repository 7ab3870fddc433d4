"""Keyed employee-record jobs over a change log.

Input: ``cell_changes`` (``row_key, family, qualifier, seq, value, op``) for a
sparse keyed table whose declared families are ``personal`` and ``official``;
``people`` for the bulk load.  The change log is stored out of ``seq`` order and
one row key receives about a twentieth of all changes; the merge rules in
``ledgerloom.operators.cells`` make the order irrelevant and combine the hot
row on the mappers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.cells import (
    CELL_COLUMNS,
    HISTORY_SPAN,
    CellState,
    cell_history,
    cells_to_rows as pivot_cells,
    delete_cells,
    latest_puts,
    lookup_rows,
    rows_to_cells,
    scan_cells,
)
from ledgerloom.operators.timeline import by_length, nearest
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.tables import load_table

DECLARED_FAMILIES = ("personal", "official")
# Flat columns of an employee row: column name -> (family, qualifier).
EMPLOYEE_COLUMNS = {
    "personal_name": ("personal", "name"),
    "personal_city": ("personal", "city"),
    "personal_age": ("personal", "age"),
    "official_name": ("official", "name"),
    "official_company": ("official", "company"),
    "official_degree": ("official", "degree"),
}
# Bulk-load mapping: person field -> (family, qualifier).
PERSON_MAPPING = {
    "name": ("personal", "name"),
    "city": ("personal", "city"),
    "age": ("personal", "age"),
    "nick_name": ("official", "name"),
    "company": ("official", "company"),
    "degree": ("official", "degree"),
}
LOOKUP_KEYS = ("emp-0000000", "emp-0000001", "emp-0000002", "emp-9999999")
LOOKUP_COLUMNS = {k: EMPLOYEE_COLUMNS[k] for k in ("personal_name", "personal_city", "official_company")}


def _changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "cell_changes")


def live_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Live cells after applying the whole change log, read once, to an empty table."""
    marks = fresh_dir(spark, "cell_marks")
    CellState.from_changes(_changes(spark, input_dir), DECLARED_FAMILIES).write(marks)
    return CellState.read(spark, marks).live()


def apply_change_batch(
    spark: SparkSession, changes: DataFrame, state_root: str, table: str, rejects_table: str,
) -> DataFrame:
    """Merge one batch of changes into the table kept under ``state_root`` and publish it.

    The merged state is written as a new version (``state_root/v=N``); the
    live cells are published to ``table`` and changes to undeclared families
    go to ``rejects_table`` (kept distinct, so a repeated batch adds nothing).
    Applying the same batch twice leaves both tables unchanged.
    """
    from ledgerloom.streaming.cells import merge_batch
    from ledgerloom.streaming.progress import list_complete_versions

    versions = list_complete_versions(spark, state_root)
    version = versions[-1] + 1 if versions else 0
    merge_batch(spark, changes, state_root, version, table, rejects_table)
    return spark.table(table)


def cells_apply_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the change log to an empty keyed table and publish its live cells."""
    root = fresh_dir(spark, "cells_apply_changes")
    return apply_change_batch(spark, _changes(spark, input_dir), root, "ledgerloom.employee_cells", "ledgerloom.employee_cell_rejects")


_PUTS_SQL = """
WITH puts AS (
  SELECT row_key, family, qualifier, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY seq DESC, value DESC NULLS LAST) AS rn
    FROM cell_changes WHERE op = 'put' AND family IN ('personal', 'official')
  ) WHERE rn = 1
), dc AS (
  SELECT row_key, family, qualifier, max(seq) AS s FROM cell_changes
  WHERE op = 'delete_cell' GROUP BY row_key, family, qualifier
), dfam AS (
  SELECT row_key, family, max(seq) AS s FROM cell_changes
  WHERE op = 'delete_family' GROUP BY row_key, family
), after_cell AS (
  SELECT p.* FROM puts p LEFT JOIN dc
    ON p.row_key = dc.row_key AND p.family = dc.family AND p.qualifier = dc.qualifier
  WHERE dc.s IS NULL OR p.seq > dc.s
), live AS (
  SELECT p.* FROM after_cell p LEFT JOIN dfam ON p.row_key = dfam.row_key AND p.family = dfam.family
  WHERE dfam.s IS NULL OR p.seq > dfam.s
)"""

CELLS_APPLY_CHANGES_SQL = _PUTS_SQL + "\nSELECT row_key, family, qualifier, value, seq FROM live"


def cells_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest put per cell of the declared families; other cells untouched."""
    return latest_puts(_changes(spark, input_dir), DECLARED_FAMILIES).select(*CELL_COLUMNS)


CELLS_UPSERT_SQL = _PUTS_SQL + "\nSELECT row_key, family, qualifier, value, seq FROM puts"


def cells_delete(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upserted cells less those named by a cell delete at or after their version."""
    return delete_cells(CellState.from_changes(_changes(spark, input_dir), DECLARED_FAMILIES).marks)


CELLS_DELETE_SQL = _PUTS_SQL + "\nSELECT row_key, family, qualifier, value, seq FROM after_cell"


def cells_delete_family(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cells after cell deletes, less those removed by family deletes (the live table)."""
    return live_table(spark, input_dir)


CELLS_DELETE_FAMILY_SQL = CELLS_APPLY_CHANGES_SQL


def cells_bulk_load(spark: SparkSession, input_dir: str, table: str = "ledgerloom.people_cells") -> DataFrame:
    """Person records as cells of the two declared families, written as the keyed table."""
    people = read_input(spark, input_dir, "people")
    cells = rows_to_cells(people, F.col("person_id"), PERSON_MAPPING)
    load_table(cells, table, mode="overwrite")
    return spark.table(table)


CELLS_BULK_LOAD_SQL = " UNION ALL ".join(
    f"SELECT CAST(person_id AS VARCHAR) AS row_key, '{fam}' AS family, '{qual}' AS qualifier, "
    f"{src} AS value FROM people WHERE {src} IS NOT NULL"
    for src, (fam, qual) in PERSON_MAPPING.items()
)


def cells_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Named columns of the requested employee rows; absent rows and cells read as NULL.

    Every merge rule is per row key, so the change log is first narrowed to the
    requested keys; that filter reaches the Parquet scan, and only the row
    groups that can hold those keys are read.
    """
    keys = spark.createDataFrame([(k,) for k in LOOKUP_KEYS], "row_key string")
    changes = _changes(spark, input_dir).where(F.col("row_key").isin(list(LOOKUP_KEYS)))
    live = CellState.from_changes(changes, DECLARED_FAMILIES).live()
    return lookup_rows(live, keys, LOOKUP_COLUMNS).select("row_key", *LOOKUP_COLUMNS)


def _pivot_sql(columns) -> str:
    return ", ".join(
        f"max(CASE WHEN family = '{fam}' AND qualifier = '{qual}' THEN value END) AS {name}"
        for name, (fam, qual) in columns.items()
    )


CELLS_LOOKUP_SQL = _PUTS_SQL + f"""
, keys AS (SELECT unnest({list(LOOKUP_KEYS)}) AS row_key)
, rows AS (SELECT row_key, {_pivot_sql(LOOKUP_COLUMNS)} FROM live GROUP BY row_key)
SELECT keys.row_key, {", ".join(LOOKUP_COLUMNS)} FROM keys LEFT JOIN rows USING (row_key)
"""


def cells_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """All live cells in byte order of row key, family, qualifier."""
    return scan_cells(live_table(spark, input_dir))


CELLS_SCAN_SQL = CELLS_APPLY_CHANGES_SQL + " ORDER BY row_key, family, qualifier"


def cells_to_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """One flat row per live row key with the six employee columns."""
    return pivot_cells(live_table(spark, input_dir), EMPLOYEE_COLUMNS).select(
        "row_key", *EMPLOYEE_COLUMNS
    )


CELLS_TO_ROWS_SQL = _PUTS_SQL + f"\nSELECT row_key, {_pivot_sql(EMPLOYEE_COLUMNS)} FROM live GROUP BY row_key"


def cells_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of every cell with the time it was live, so that the table can be read as of any moment."""
    return cell_history(_changes(spark, input_dir), DECLARED_FAMILIES)


_HISTORY_SQL = """
WITH declared AS (SELECT * FROM cell_changes WHERE family IN ('personal', 'official')
), versions AS (
  SELECT row_key, family, qualifier, seq, max(value) AS value FROM declared WHERE op = 'put' GROUP BY ALL
), cells AS (SELECT DISTINCT row_key, family, qualifier FROM declared WHERE op <> 'delete_family'
), deletes AS (
  SELECT row_key, family, qualifier, seq FROM declared WHERE op = 'delete_cell'
  UNION
  SELECT c.row_key, c.family, c.qualifier, d.seq FROM declared d JOIN cells c USING (row_key, family) WHERE d.op = 'delete_family'
), ends AS (
  SELECT row_key, family, qualifier, seq, 'put' AS how FROM versions UNION ALL SELECT *, 'delete' FROM deletes
), history AS (
  SELECT v.row_key, v.family, v.qualifier, any_value(v.value) AS value, v.seq AS valid_from, min(e.seq) AS valid_to,
         min(e.how) FILTER (WHERE e.seq = e.first) AS ended_by
  FROM versions v LEFT JOIN (
    SELECT v.row_key, v.family, v.qualifier, v.seq AS start, e.seq, e.how, min(e.seq) OVER (PARTITION BY v.row_key, v.family, v.qualifier, v.seq) AS first
    FROM versions v JOIN ends e ON v.row_key = e.row_key AND v.family = e.family
      AND v.qualifier IS NOT DISTINCT FROM e.qualifier AND e.seq > v.seq
  ) e ON v.row_key = e.row_key AND v.family = e.family AND v.qualifier IS NOT DISTINCT FROM e.qualifier AND v.seq = e.start
  WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.row_key = v.row_key AND d.family = v.family
                    AND d.qualifier IS NOT DISTINCT FROM v.qualifier AND d.seq = v.seq)
  GROUP BY v.row_key, v.family, v.qualifier, v.seq
)"""

CELLS_HISTORY_SQL = _HISTORY_SQL + "\nSELECT * FROM history"


def profile_at_company_change(spark: SparkSession, input_dir: str, span: int = HISTORY_SPAN) -> DataFrame:
    """For every company an employee was given: city, degree and previous company as of that moment.

    One pass along each employee's versions finds the latest of each cell; no version is joined
    with all others.
    """
    history = stage(cells_history(spark, input_dir).where("""
        (family, qualifier) IN (('official', 'company'), ('official', 'degree'), ('personal', 'city'))"""),
        f"{fresh_dir(spark, 'profile_at_company_change')}/history")
    short, long = by_length(history, ["row_key"])
    return _profiles(short, None).unionByName(_profiles(long, span))


def _profiles(history: DataFrame, span: int | None) -> DataFrame:
    """``profile_at_company_change`` of the versions in ``history``, looked up within stretches of ``span``."""
    version = F.struct("value", "valid_to")
    moments = history.groupBy("row_key", F.col("valid_from").alias("seq")).agg(
        *(F.max(F.when(F.col("qualifier") == q, version)).alias(f"new_{q}") for q in ("company", "city", "degree")))
    known = nearest(moments, ["row_key"], "seq", {q: F.col(f"new_{q}") for q in ("city", "degree")}, span)
    known = nearest(known.where("new_company IS NOT NULL"), ["row_key"], "seq", {"previous": F.col("new_company")}, span, same=False)
    alive = lambda q, at: F.when(F.coalesce(F.col(f"{q}.valid_to") > at, F.lit(True)), F.col(f"{q}.value"))
    seq = F.col("seq")
    return known.select("row_key", "seq", F.col("new_company.value").alias("company"), alive("city", seq).alias("city"),
                        alive("degree", seq).alias("degree"), alive("previous", seq - 1).alias("previous_company"))


PROFILE_AT_COMPANY_CHANGE_SQL = _HISTORY_SQL + """
SELECT c.row_key, c.valid_from AS seq, c.value AS company,
       (SELECT any_value(h.value) FROM history h WHERE h.row_key = c.row_key AND h.family = 'personal' AND h.qualifier = 'city'
        AND h.valid_from <= c.valid_from AND (h.valid_to IS NULL OR h.valid_to > c.valid_from)) AS city,
       (SELECT any_value(h.value) FROM history h WHERE h.row_key = c.row_key AND h.family = 'official' AND h.qualifier = 'degree'
        AND h.valid_from <= c.valid_from AND (h.valid_to IS NULL OR h.valid_to > c.valid_from)) AS degree,
       (SELECT any_value(h.value) FROM history h WHERE h.row_key = c.row_key AND h.family = 'official' AND h.qualifier = 'company'
        AND h.valid_from <= c.valid_from - 1 AND (h.valid_to IS NULL OR h.valid_to > c.valid_from - 1)) AS previous_company
FROM history c WHERE c.family = 'official' AND c.qualifier = 'company'
"""
