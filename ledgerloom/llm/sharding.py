"""Shards of near-equal size by way of fixed virtual slots.

Records hash into a fixed number of slots that never change.  Bytes are summed per slot,
and a small versioned table maps slots to shards.  Rebalancing, or another number of
shards, edits that table: slots stay where they are as long as their shard has room, so
few records move.  All steps over records are built-in functions; the only things sorted
in one task are the slots, whose number is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
RECORD_OVERHEAD = 16


def sized_records(docs: DataFrame, n_slots: int = SLOTS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col``, ``size`` (UTF-8 bytes and a fixed overhead), ``text_crc32``, ``virtual_slot``.

    A null text counts as empty.  A record without an id is placed by its text.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    crc = F.crc32(text)
    place = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), crc.cast("string")))
    return docs.select(
        F.col(id_col), (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        crc.alias("text_crc32"), F.pmod(place, F.lit(n_slots)).cast("int").alias("virtual_slot"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot in use."""
    return records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))


def map_slots(sizes: DataFrame, n_shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The slot-to-shard map: ``virtual_slot``, ``shard``, ``bytes``, ``n_rows``.

    Slots of the ``previous`` map keep their shard while it holds no more than an equal
    share of all bytes (its largest slots are kept first).  All other slots go, largest
    first, to the shard with the fewest bytes.  Equal sizes are taken in slot order, so
    the map depends on the sizes and the previous map alone.
    """
    if previous is None:
        kept = sizes.withColumn("kept", F.lit(None).cast("int"))
    else:
        before = previous.filter(F.col("shard") < n_shards).select("virtual_slot", F.col("shard").alias("old"))
        room = F.ceil(F.sum("bytes").over(Window.partitionBy()) / n_shards)
        filled = F.sum("bytes").over(
            Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        kept = sizes.join(F.broadcast(before), "virtual_slot", "left").withColumn(
            "kept", F.when(filled <= room, F.col("old"))).drop("old")
    slot = F.struct("kept", (-F.col("bytes")).alias("less"), "virtual_slot", "n_rows")
    every = kept.agg(F.array_sort(F.collect_list(slot)).alias("slots"))

    held = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s["kept"] == shard), F.lit(0).cast("long"),
        lambda total, s: total - s["less"]))
    start = F.struct(held.alias("loads"), F.array().cast("array<int>").alias("shards"))

    def place(state, s):
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda load, i: F.when(i == lightest, load - s["less"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(lightest)).alias("shards"))

    free = every.select(
        F.filter("slots", lambda s: s["kept"].isNotNull()).alias("stay"),
        F.filter("slots", lambda s: s["kept"].isNull()).alias("free"), start.alias("start"))
    placed = free.select("stay", F.arrays_zip(
        F.col("free").alias("slot"),
        F.aggregate("free", F.col("start"), place)["shards"].alias("shard")).alias("moved"))
    rows = placed.select(F.inline(F.concat(
        F.transform("stay", lambda s: F.struct(s.alias("slot"), s["kept"].alias("shard"))),
        F.transform("moved", lambda m: F.struct(m["slot"].alias("slot"), m["shard"].alias("shard"))))))
    return rows.select(F.col("slot.virtual_slot").alias("virtual_slot"), "shard",
                       (-F.col("slot.less")).alias("bytes"), F.col("slot.n_rows").alias("n_rows"))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Keep a map as one version below ``folder`` and read it back."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def latest_map(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The newest stored map and its version."""
    every = spark.read.parquet(folder)
    version = every.agg(F.max("version")).first()[0]
    return every.filter(F.col("version") == version).drop("version"), version


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give every record its ``shard`` and its ``slot``, a gapless place in the shard from 0.

    A place is the number of records in the shard's earlier virtual slots plus the rank
    inside the record's own, so no task sorts a whole shard.  Equal rows get any order.
    """
    before = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_rows")
    starts = slot_map.select("virtual_slot", "shard", before.alias("slots_before"))
    order = [c for c in records.columns if c != "virtual_slot"]
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.withColumn("rank", rank).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", (F.col("slots_before") + F.col("rank") - 1).cast("long"))
            .drop("rank", "slots_before"))
