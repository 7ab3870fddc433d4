"""The change log applied to the keyed table as a stream.

Each micro-batch of changes becomes a version of the table's mergeable state
(see ``ledgerloom.operators.cells``): the batch's own maxima, so a batch writes
what it changed, with a full base folded in every few batches.  Versions are
named by batch id and the merge is idempotent, so a batch that is replayed
after a stop rewrites the same version; Spark's checkpoint records which
batches are done, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cells import CellState, undeclared_changes
from ledgerloom.session import fresh_dir
from ledgerloom.sources.schemas import CELL_CHANGES
from ledgerloom.sources.tables import load_table
from ledgerloom.streaming.progress import base_and_deltas, mark_complete, table_feed
from ledgerloom.streaming.ratings import bounded_feed, run_until_caught_up

DECLARED_FAMILIES = ("personal", "official")
# A new base folds the deltas once this many have accumulated.
COMPACT_EVERY = 16


def change_feed(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    return bounded_feed(spark, CELL_CHANGES, folder, file_glob, max_files_per_trigger)


def current_state(spark: SparkSession, state_root: str, below: int | None = None) -> CellState | None:
    """The table's state: the latest base merged with the deltas committed after it."""
    base, deltas = base_and_deltas(spark, state_root, below)
    versions = ([base] if base is not None else []) + deltas
    if not versions:
        return None
    return CellState.combine([CellState.read(spark, f"{state_root}/v={v}") for v in versions])


def current_rejects(spark: SparkSession, state_root: str, below: int | None = None) -> DataFrame | None:
    base, deltas = base_and_deltas(spark, state_root, below)
    versions = ([base] if base is not None else []) + deltas
    if not versions:
        return None
    return spark.read.parquet(*[f"{state_root}/v={v}/rejected" for v in versions]).distinct()


def merge_batch(
    spark: SparkSession, changes: DataFrame, state_root: str, version: int, table: str | None = None,
    rejects_table: str | None = None, compact_every: int = COMPACT_EVERY,
) -> str:
    """Commit one batch of changes as version ``version`` of the state under ``state_root``.

    The version holds only the batch's own maxima (a delta), except every
    ``compact_every`` batches, when the base and its deltas are folded into a
    new base.  Only versions older than ``version`` are read, so replaying a
    batch rewrites the same folder.  With ``table`` the live cells are
    published; with ``rejects_table`` the changes to undeclared families.
    """
    base, deltas = base_and_deltas(spark, state_root, version)
    batch = CellState.from_changes(changes, DECLARED_FAMILIES)
    rejected = undeclared_changes(changes, DECLARED_FAMILIES)
    path = f"{state_root}/v={version}"
    fold = len(deltas) >= compact_every
    if fold:
        older = current_state(spark, state_root, version)
        batch = CellState.combine([older, batch])
        rejected = current_rejects(spark, state_root, version).unionByName(rejected)
    batch.write(path)
    rejected.distinct().write.mode("overwrite").parquet(f"{path}/rejected")
    mark_complete(spark, path, base=fold)
    if table:
        load_table(current_state(spark, state_root).live(), table, mode="overwrite")
    if rejects_table:
        load_table(current_rejects(spark, state_root), rejects_table, mode="overwrite")
    return path


def cells_stream_job(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, table: str | None = None,
    rejects_table: str | None = None, compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the change stream into the state under ``root/state``; return the live cells."""
    state_root = f"{root}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds both the state and the rejects: read it once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_batch(spark, batch, state_root, batch_id, table, rejects_table, compact_every)
        finally:
            batch.unpersist()

    writer = change_feed(spark, folder, file_glob, max_files_per_trigger).writeStream.foreachBatch(apply)
    run_until_caught_up(writer, f"{root}/checkpoint")
    state = current_state(spark, state_root)
    if state is None:
        return spark.createDataFrame([], "row_key string, family string, qualifier string, value string, seq long")
    return state.live()


def cells_stream_apply(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change log as a stream; publish the live cells and the rejected changes."""
    root = root or fresh_dir(spark, "cells_stream_apply")  # a folder of an earlier run continues it
    folder, files = table_feed(spark, input_dir, "cell_changes")
    return cells_stream_job(spark, folder, root, file_glob=files, table="ledgerloom.streamed_cells",
                            rejects_table="ledgerloom.streamed_cell_rejects")


def _stream_sql() -> str:
    from ledgerloom.plans.cells import CELLS_APPLY_CHANGES_SQL

    return CELLS_APPLY_CHANGES_SQL


CELLS_STREAM_APPLY_SQL = _stream_sql()
