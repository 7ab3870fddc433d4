"""Documents linked by the Jaccard similarity of their word shingles.

Shingles are ordered by rarity.  Two similar documents share at least L shingles in their
L-prefixes: the rarest ones that a document can't be similar without, and L - 1 more.  Each
document chooses its own L.  Where its prefix holds frequent shingles, a longer prefix with
more required matches costs less than verifying the candidates that one match would bring.

A template that thousands of documents fill in differently would give millions of links.
Classes need far fewer: documents are first compared with the purest one that shares a
prefix shingle, and only pairs that are still in different classes are compared after that.
No pair that could join two classes is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.text import WordHashes, gram_hashes, signed, slices
from ledgerloom.session import fresh_dir, stage

SHINGLE = 5
COUNTERS = 1 << 20
FILTER_BITS = 1 << 24
MOST_MATCHES = 32
# Estimated documents that share a shingle which isn't known to be frequent, and the cost of
# verifying a candidate, per shingle of its set, against that of one shingle in a prefix.
BACKGROUND = 0.1
VERIFY_COST = 0.05
REMEMBERED = 200_000
# Similar: intersection / union >= 3 / 4, so intersection >= 3 / 7 of both sizes together,
# >= 3 / 4 of the larger size, and >= 6 / 7 of the smaller one.


def shingle_sets(texts: list[bytes | None], hashes: WordHashes) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for text in texts:
        words = hashes.of((text or b"").lower().split())
        yield np.unique(gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _content(text: bytes | None) -> int:
    return xxhash.xxh3_64_intdigest(text or b"") - 2**63


def _sizes_and_counts(docs: DataFrame) -> DataFrame:
    """A row (``id``, ``key``, ``content``, ``n``) for each document; rows with ``counter`` sum up shingles.

    ``key`` stands for the set of shingles and ``content`` for the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in slices(batches, 2 << 20):
            keys, sizes, texts = [], [], batch.column(1).to_pylist()
            for shingles in shingle_sets(texts, hashes):
                # The shingles of one text are distinct, but may share a counter.
                np.add.at(counts, (shingles & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                keys.append(_key(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(map(_content, texts), pa.int64()),
                 pa.array(sizes, pa.int64()), pa.nulls(len(keys), pa.int32())], names=names)
        for at in range(0, COUNTERS, 1 << 16):
            used = at + np.flatnonzero(counts[at : at + (1 << 16)])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), id_type), *[pa.nulls(len(used), pa.int64())] * 2, pa.array(counts[used]),
                 pa.array(used, pa.int32())], names=names)

    names = ["id", "key", "content", "n", "counter"]
    id_type = docs.limit(0).select("id").toArrow().schema.field("id").type
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key long, content long, n long, counter int")


def choose_matches(frequency: np.ndarray, first: int, n: int) -> int:
    """How many shared shingles to ask for, given estimated frequencies in prefix order.

    ``first`` is the length of the prefix of a set of ``n`` for one match.  A longer prefix costs its own
    entries and their matches; at most (all matches) / L documents can share L shingles, and
    each of those costs a comparison of whole sets.  Every match asked for also loosens the
    bound on places by one shingle, so small sets ask for few.
    """
    matches = np.arange(1, min(MOST_MATCHES, 1 + n // 128) + 1)
    shared = np.cumsum(frequency[: first + len(matches) - 1] + BACKGROUND)[first - 1 :]
    return int(matches[np.argmin(matches + shared * (1 + VERIFY_COST * n / matches))])


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Prefix shingles of every distinct set: ``shingle``, ``key`` and ``place``.

    ``place`` holds the shingle's place in the document's order, the size of the set and the
    number of matches to ask for (see ``_PLACE``); it sorts by the first of them.
    """
    frequency = np.maximum(counts - np.median(counts), 0).astype(np.float32)
    rank = np.empty(COUNTERS, np.uint32)
    rank[np.argsort(counts, kind="stable")] = np.arange(COUNTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in slices(batches, 4 << 20):
            parts, keys, sizes = [], [], []
            places = []
            for shingles in shingle_sets(batch.column(1).to_pylist(), hashes):
                n = len(shingles)
                if not n or (key := _key(shingles)) in seen:
                    continue
                seen.add(key)
                counter = shingles & np.uint64(COUNTERS - 1)
                order = np.argsort(rank[counter], kind="stable")
                first = n - -(-3 * n // 4) + 1
                matches = choose_matches(frequency[counter[order[: first + MOST_MATCHES]]], first, n)
                size = first + matches - 1
                parts.append(shingles[order[:size]])
                places.append((np.arange(size) << 36) + (n << 6) + matches)
                keys.append(key)
                sizes.append(size)
            if len(seen) > REMEMBERED:
                seen.clear()
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [signed(np.concatenate(parts)), pa.array(np.repeat(np.array(keys, np.int64), sizes)),
                     pa.array(np.concatenate(places))], names=["shingle", "key", "place"])

    return docs.mapInArrow(run, "shingle long, key long, place long")


# Place in the order (27 bits), size of the set (30 bits), matches to ask for (6 bits).
_PLACE = {"at": "shiftright({0}, 36)", "n": "shiftright({0}, 6) & 1073741823L", "matches": "{0} & 63L"}


def _verified(pairs: DataFrame, docs: DataFrame, contents: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a``, ``b`` of set keys whose sets are similar, written to ``folder``.

    Sets are computed again for one text of each set in a candidate pair; a bitmap of fixed
    size keeps most other texts from being split at all.
    """
    bit = F.pmod(F.col("content"), F.lit(FILTER_BITS)) + 1
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(contents, "key")
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in (wanted.groupBy(F.bitmap_bucket_number(bit).alias("block"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
                        .collect()):  # 512 blocks of 4 KB at most
        bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in slices(batches, 4 << 20):
            texts = []
            for text in batch.column(1).to_pylist():
                content = _content(text)
                bit = content % FILTER_BITS
                if bitmap[bit >> 3] >> (bit & 7) & 1 and content not in seen:
                    seen.add(content)
                    texts.append(text)
            if len(seen) > REMEMBERED:
                seen.clear()
            found = list(shingle_sets(texts, hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_key, found), pa.int64()), pa.array((f.tobytes() for f in found), pa.binary())],
                names=["key", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            keep = []
            for x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = stage(docs.mapInArrow(sets, "key long, shingles binary"), f"{folder}/sets")
    members = members.groupBy("key").agg(F.max("shingles").alias("shingles"))
    return stage(pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b")
                 .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"), f"{folder}/similar")


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """For each document the purest document of its shingles' groups that shares most of them.

    Documents that share few are left to the exact step.
    """
    votes = (shared.filter((F.col("hub.key") != F.col("key")) & (4 * F.least("n", "hub.n") >= 3 * F.greatest("n", "hub.n")))
             .groupBy("key", F.col("hub.key").alias("hub"))
             .agg(F.count(F.lit(1)).alias("votes"), F.first("n").alias("n")).filter("32 * votes >= n"))
    return (votes.groupBy("key").agg(F.max(F.struct("votes", "hub")).alias("best"))
            .select(F.col("key").alias("a"), F.col("best.hub").alias("b")))


def _open_pairs(shared: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """All candidate pairs whose documents are in different classes."""
    marked = stage(shared.drop("hub").join(classes.toDF("key", "root"), "key", "left")
                   .withColumn("root", F.coalesce("root", "key")), f"{folder}/marked")
    mixed = stage(marked.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                  .filter("low < high").select("shingle"), f"{folder}/mixed")
    rows = stage(marked.join(mixed, "shingle"), f"{folder}/open")
    large = rows.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("key", "n", "at", "matches", "root")))
    # The prefix that a document needs when the other is at least as large.
    short = rows.filter("at < n - (6 * n + 6) div 7 + matches")
    small = short.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("key", "n", "at", "matches", "root")))
    # The first L shared shingles of a similar pair leave enough shingles after them.
    possible = F.expr("""
        root_a != root_b AND (n_b < n_a OR n_b = n_a AND key_b < key_a) AND 4L * n_b >= 3L * n_a
        AND 7L * (least(n_a - at_a, n_b - at_b) + least(matches_a, matches_b) - 1) >= 3L * (n_a + n_b)""")
    return (large.join(small, "shingle").filter(possible)
            .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("needed"))
            .filter("shared >= needed").select("a", "b"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents connected by links, one row per input row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Two
    documents are linked if their sets of distinct 5-word shingles have a Jaccard similarity
    of 0.75 or more; a text of fewer words is one shingle.  Returns ``id_col``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links.  Null and empty texts have no
    shingles and no links.  Ids may repeat; a row without an id has its class's smallest id.
    Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "jaccard_join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scanned = stage(_sizes_and_counts(texts), f"{folder}/scanned")
    counts = np.zeros(COUNTERS, np.int64)
    # A fixed number of counters.
    summed = scanned.filter("counter IS NOT NULL").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["counter"].to_numpy()] = summed["n"].to_numpy()
    documents = scanned.filter("counter IS NULL").select("id", "key", "n")
    contents = scanned.filter("key IS NOT NULL").groupBy("key").agg(F.min("content").alias("content"))

    group = Window.partitionBy("shingle").orderBy("place", "key")
    first = F.first(F.struct("key", "place")).over(group)
    shared = stage(
        _prefixes(texts, counts).withColumn("first", first).withColumn("next", F.lead("key").over(group))
        .filter((F.col("first.key") != F.col("key")) | F.col("next").isNotNull())
        .select("shingle", "key", *(F.expr(e.format("place")).alias(c) for c, e in _PLACE.items()),
                F.struct("first.key", *(F.expr(e.format("first.place")).alias(c) for c, e in _PLACE.items())).alias("hub")),
        f"{folder}/shared")
    links = _verified(stage(_hub_pairs(shared), f"{folder}/hub-pairs"), texts, contents, f"{folder}/hubs")
    classes = components(links, f"{folder}/hub-classes")
    more = _verified(stage(_open_pairs(shared, classes, folder), f"{folder}/open-pairs"), texts, contents, f"{folder}/rest")
    classes = components(classes.union(more), f"{folder}/classes")

    # Smallest id of each set, then of each class; both reach the documents through plain joins.
    smallest = (documents.filter("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                .join(classes.toDF("key", "root"), "key", "left"))
    roots = classes.select("root").distinct().select(F.col("root").alias("key"), F.lit(True).alias("is_root"))
    sets = stage(smallest.join(roots, "key", "left").filter("copies > 1 OR root IS NOT NULL OR is_root")
                 .select("key", "least", F.coalesce("root", "key").alias("root")), f"{folder}/sets")
    lowest = stage(sets.groupBy("root").agg(F.min("least").alias("component_id")), f"{folder}/lowest")
    labels = stage(sets.join(lowest, "root").select("key", "component_id"), f"{folder}/labels")
    return documents.join(labels, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller id.

    Rows without an id stay.  Of rows that share an id, all stay or all go.
    """
    others = (link_documents(docs, id_col, text_col).filter(F.col(id_col) != F.col("component_id"))
              .select(F.col(id_col)).distinct())
    return docs.join(others, id_col, "left_anti").select(docs.columns)
