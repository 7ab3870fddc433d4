"""Slots never move a record; the map alone decides on shards."""

import zlib

from pyspark.sql import functions as F

from ledgerloom.llm import sharding


def documents(spark, n=3000):
    rows = [(i, "x" * (i * 37 % 900), "s") for i in range(n)] + [(None, "no id", "s"), (n, None, "s"), (n + 1, "ä", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


def test_sizes_and_gapless_places(spark):
    records = sharding.sized_records(documents(spark)).cache()
    rows = sharding.place_records(records, sharding.map_slots(sharding.slot_sizes(records), 7)).collect()
    assert len(rows) == 3003
    loads, places = {}, {}
    for r in rows:
        loads[r["shard"]] = loads.get(r["shard"], 0) + r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert set(loads) == set(range(7)) and max(loads.values()) - min(loads.values()) <= 1000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3000]["size"] == 16 and by_id[3000]["text_crc32"] == 0
    assert by_id[3001]["size"] == 18 and by_id[3001]["text_crc32"] == zlib.crc32("ä".encode())


def test_editing_the_map_moves_few_records(spark, scratch):
    sizes = sharding.slot_sizes(sharding.sized_records(documents(spark))).cache()
    sharding.store_map(sharding.map_slots(sizes, 7), scratch, 1)
    first, version = sharding.latest_map(spark, scratch)
    assert version == 1
    grown = sharding.store_map(sharding.map_slots(sizes, 8, previous=first), scratch, 2)
    assert sharding.latest_map(spark, scratch)[1] == 2
    both = grown.join(first.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot")
    moved = both.filter("shard != old").agg(F.sum("bytes")).first()[0]
    total, loads = sizes.agg(F.sum("bytes")).first()[0], grown.groupBy("shard").agg(F.sum("bytes")).collect()
    assert len(loads) == 8 and moved < 0.2 * total
    assert max(r[1] for r in loads) < 1.05 * total / 8
    shrunk = sharding.map_slots(sizes, 3, previous=grown).agg(F.max("shard"), F.sum("bytes")).first()
    assert tuple(shrunk) == (2, total)


def test_empty_table(spark):
    records = sharding.sized_records(documents(spark).limit(0))
    assert sharding.place_records(records, sharding.map_slots(sharding.slot_sizes(records), 3)).count() == 0
