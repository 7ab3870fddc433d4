"""Benchmark passages in documents, found by a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window into shingles.  A document
can only contain a window if it contains all of its shingles, so joining on the one that
is rarest in the documents (the necessary prefix for full containment) misses nothing.
Length and position bounds and the exact sequence of the whole window decide.

Only document shingles that may belong to an item leave the scan's tasks: a bitmap of
fixed size, made from the items, sorts out the rest.  The join itself is an ordinary
equi-join, so neither side needs to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import WordHashes, gram_hashes, signed, slices, unused_name
from ledgerloom.session import fresh_dir, stage

WINDOW = 10
SHINGLE = 5
FILTER_BITS = 1 << 24

# ASCII letters in lower case and digits make words, as do all bytes of other characters.
_TABLE = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TABLE).split()


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Shingles for windows of ``size`` words; windows of other sizes have others."""
    return gram_hashes(words, min(SHINGLE, size)) ^ np.uint64(size * 0x9E3779B97F4A7C15 % 2**64)


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every window of every item: ``item``, ``size``, ``sequence`` (its hash) and ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = hashes.of(_words(text))
                if len(words):
                    size = min(WINDOW, len(words))
                    shingles = _shingles(words, size).view(np.int64)
                    span = size - min(SHINGLE, size) + 1
                    for i, sequence in enumerate(gram_hashes(words, size).view(np.int64).tolist()):
                        rows.append({"item": item, "size": size, "sequence": sequence,
                                     "shingles": shingles[i : i + span].tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("item", pa.string()), ("size", pa.int32()), ("sequence", pa.int64()),
                 ("shingles", pa.list_(pa.int64()))]))

    return (items.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "item string, size int, sequence long, shingles array<long>"))


def _bit(shingle):
    return F.pmod(shingle, F.lit(FILTER_BITS)) + 1


def _possible_shingles(docs: DataFrame, sizes: list[int], bitmap: np.ndarray) -> DataFrame:
    """Per document its length and each shingle that the bitmap lets pass.

    ``windows`` of a shingle at position p holds the hashes of the windows that start at
    p, p - 1, ... and contain the shingle (null where the document's ends leave no room).
    """
    fields = pa.struct([("shingle", pa.int64()), ("position", pa.int32()), ("size", pa.int32()),
                        ("windows", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        allowed = np.unpackbits(bitmap, bitorder="little").astype(bool)
        for batch in slices(batches, 8 << 20):
            lengths, every = [], []
            for text in batch.column(2).to_pylist():
                words, found = hashes.of(_words(text)), []
                for size in sizes:
                    shingles = _shingles(words, size)
                    at = np.flatnonzero(allowed[shingles & np.uint64(FILTER_BITS - 1)])
                    if len(at) and len(words) >= size:
                        span = size - min(SHINGLE, size) + 1
                        sequences = gram_hashes(words, size).view(np.int64)
                        starts = at[:, None] - np.arange(span)
                        inside = (starts >= 0) & (starts < len(sequences))
                        windows = sequences[np.where(inside, starts, 0)].astype(object)
                        windows[~inside] = None
                        found += [{"shingle": s, "position": p, "size": size, "windows": w} for s, p, w in zip(
                            shingles[at].view(np.int64).tolist(), at.tolist(), windows.tolist()) if any(
                            x is not None for x in w)]
                lengths.append(len(words))
                every.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()), pa.array(every, pa.list_(fields))],
                names=["row", "id", "n_words", "found"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, id {kind}, n_words long, found array<struct<shingle: long, "
                                "position: int, size: int, windows: array<long>>>")


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document lie in a passage of an item.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.  A
    window is 10 consecutive words of an item, or the whole item if it is shorter.  Returns
    one row per input row: ``id_col``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (sorted ids, as strings, of items with such windows) and ``spans``
    (the windows' first word and length).  Null texts have no words; items without words or
    id match nothing; document ids may be null or repeat; other columns are ignored.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "decontamination")
    windows = stage(item_windows(items, item_id_col, item_text_col), f"{folder}/windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # 10 at most
    bit = _bit(F.col("shingle"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in (windows.select(F.explode("shingles").alias("shingle"))
                        .groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
                        .collect()):  # 512 blocks of 4 KB at most
        bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    scanned = stage(_possible_shingles(texts, sizes, bitmap), f"{folder}/scanned")

    in_docs = scanned.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*")
    rarity = in_docs.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    prefix = stage(
        windows.select("item", "size", "sequence", F.posexplode("shingles").alias("offset", "shingle"))
        .join(rarity, "shingle")
        .groupBy("item", "size", "sequence").agg(
            F.min(F.struct("n", "shingle", "offset")).alias("rarest"), F.count(F.lit(1)).alias("present"))
        .select("item", F.col("size").alias("length"), "sequence", "rarest.shingle", "rarest.offset"),
        f"{folder}/prefix")
    start = F.col("position") - F.col("offset")
    hits = (in_docs.join(prefix, "shingle")
            .filter((F.col("size") == F.col("length")) & (start >= 0) & (start + F.col("length") <= F.col("n_words"))
                    & (F.get("windows", F.col("offset")) == F.col("sequence")))
            .groupBy("row").agg(
                F.array_sort(F.collect_set(F.struct(start.alias("start"), "length"))).alias("spans"),
                F.array_sort(F.collect_set("item")).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda state, s: F.struct(
            F.greatest(state["end"], s["start"] + s["length"]).alias("end"),
            (state["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(state["end"], s["start"]))).alias("n")))
    no_items, no_spans = F.array().cast("array<string>"), F.array().cast("array<struct<start: int, length: int>>")
    return (scanned.select("row", "id", "n_words").join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"), F.coalesce("spans", no_spans).alias("spans")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in which a window of an item occurs.

    Documents are told apart by a hash of their text, which alone decides, so ids may be
    null or repeat.  Null and empty texts stay; without items, or for an empty table, ``docs``
    comes back as it is.  Other columns may have any name.
    """
    key = unused_name(docs, "leak")
    text = F.xxhash64(F.col(text_col))
    found = find_items(docs.select(text.alias("key"), F.col(text_col).alias("text")), items, id_col="key")
    leaks = stage(found.filter("n_hit > 0").select(F.col("key").alias(key)).distinct(),
                  f"{fresh_dir(docs.sparkSession, 'decontamination')}/leaks")
    return docs.join(leaks, text == F.col(key), "left_anti")
