"""Passages of many words that several documents share, by hashes of word windows.

A minimiser is the 8-word sequence with the smallest hash within reach, so documents that share a
passage have the same minimisers in it.  Minimisers that occur once are done.  Around the others
every window of the required length is hashed; windows that other documents have too are joined
into the longest passages they cover.

Minima and maxima per sequence are combined before each shuffle, and repeated windows meet
their documents in a plain join, so a passage in a third of all documents needs no large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import WordHashes, gram_hashes, signed, slices
from ledgerloom.session import fresh_dir, stage

MIN_WORDS = 50
GRAM = 8
FILTER_BITS = 1 << 26
# Texts are hashed together in slices of this size: few array operations, and little memory.
SLICE_BYTES = 1 << 20


def minimisers(words: np.ndarray, min_words: int) -> np.ndarray:
    """For every window of ``min_words`` words the smallest hash of its 8-word sequences."""
    grams, reach = gram_hashes(words, GRAM), min_words - GRAM + 1
    count = len(grams) - reach + 1
    if count <= 0:
        return grams[:0]
    # Minima from either end of blocks as long as the reach: each window spans two blocks.
    fill = np.full(-len(grams) % reach, np.iinfo(np.uint64).max, np.uint64)
    blocks = np.r_[grams, fill].reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[reach - 1 : reach - 1 + count])


def _text_windows(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """All texts as one run of word hashes; the text of each word; the smallest hash of each window,
    and whether the window lies within one text."""
    words, owner = WordHashes.of_texts(texts)
    smallest = minimisers(words, min_words)
    return words, owner, smallest, owner[: len(smallest)] == owner[len(owner) - len(smallest) :]


def _retained(docs: DataFrame, min_words: int) -> DataFrame:
    """The minimisers of every document, each once for a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            _, owner, smallest, within = _text_windows(batch.column(2), min_words)
            each = pa.table({"text": owner[: len(smallest)][within], "gram": signed(smallest[within])})
            yield from each.group_by(["text", "gram"], use_threads=False).aggregate([]).select(["gram"]).to_batches()

    return docs.mapInArrow(run, "gram long")


def _windows(docs: DataFrame, shared: Broadcast, min_words: int) -> DataFrame:
    """Windows whose minimiser other documents may have too: ``row``, ``id``, ``at``, ``window``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in slices(batches, SLICE_BYTES):
            words, owner, smallest, within = _text_windows(batch.column(2), min_words)
            bit = smallest & np.uint64(FILTER_BITS - 1)
            found = np.flatnonzero(within & (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0))
            if len(found):
                text = owner[found]
                start = np.searchsorted(owner, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                     pa.array(found - start, pa.int32()), signed(gram_hashes(words, min_words)[found])],
                    names=["row", "id", "at", "window"])

    return docs.mapInArrow(run, f"row long, id {docs.schema['id'].dataType.simpleString()}, at int, window long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of ``min_words`` words or more that another document has too.

    Words are runs of characters other than ASCII white space, compared with A-Z in lower
    case.  Returns one row per longest passage: ``id_col``, ``start_word``, ``end_word`` (from
    0, end excluded) and ``first_id``, the smallest id of a document in which the passage's
    first ``min_words`` words occur.  What repeats only within one document is not reported;
    neither are null or shorter texts.  Rows that share an id count as different documents.
    Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "passage_dedup")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    bit = F.pmod("gram", F.lit(FILTER_BITS)) + 1
    neighbours = _retained(texts, min_words).groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in (neighbours.groupBy(F.bitmap_bucket_number(bit).alias("block"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
                        .collect()):  # 2,048 blocks of 4 KB at most
        bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    windows = stage(_windows(texts, shared, min_words), f"{folder}/windows")
    repeated = stage(windows.groupBy("window").agg(F.min("row").alias("low"), F.max("row").alias("high"),
                                                   F.min("id").alias("first_id"))
                     .filter("low < high").select("window", "first_id"), f"{folder}/repeated")
    hits = windows.join(repeated, "window").groupBy("row").agg(
        F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("at", "first_id"))).alias("hits"))

    # Windows that overlap or touch make up one passage.
    place = lambda i, beyond: F.coalesce(F.get("hits", i)["at"], F.lit(beyond))
    starts = F.filter("hits", lambda h, i: h["at"] - place(i - 1, -min_words - 1) > min_words)
    ends = F.filter("hits", lambda h, i: place(i + 1, 2**31 - 1) - h["at"] > min_words)
    passages = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda p: F.struct(
        p["s"]["at"].alias("start_word"), (p["e"]["at"] + min_words).alias("end_word"),
        p["s"]["first_id"].alias("first_id")))
    return hits.select("id", F.inline(passages)).withColumnRenamed("id", id_col)
