"""Helpers that run inside tasks: splitting text and hashing words and word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

# The split pattern shared by the byte-level vocabularies.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_pieces = regex.compile(PIECE_PATTERN).findall
# Unicode versions disagree on a few characters from here on; the tokenizers library decides.
_newer_characters = regex.compile("[԰-\U0010ffff]").search
_byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)


def split_pieces(text: str) -> list[str]:
    """Every match of ``PIECE_PATTERN``, which together cover the whole text."""
    if _newer_characters(text):
        return [text[a:b] for _, (a, b) in _byte_level.pre_tokenize_str(text)]
    return _pieces(text)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python at most ``rows`` rows at a time.

    Spark and the Python worker both hold a batch whole, and 10,000 long documents (Spark's
    own setting) take many times their memory.  Applies to all later work of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes (one row at least)."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, int(batch.num_rows * size / max(size, batch.nbytes)))
            for at in range(0, batch.num_rows, step):
                yield batch.slice(at, step)
    # Workers live on after a task; what it no longer needs goes back to the system.
    pa.default_memory_pool().release_unused()


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` distinct words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    @staticmethod
    def of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts, one text after the other, and the index of each word's text.

        Words are runs of characters other than ASCII white space, with A-Z in lower case.  Each
        distinct word is hashed once, and none is remembered.
        """
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string(), safe=False)))
        words, owner = split.flatten(), pc.list_parent_indices(split)
        filled = pc.not_equal(words, "")  # white space at either end of a text leaves an empty word
        words, owner = words.filter(filled).dictionary_encode(), owner.filter(filled)
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        return hashes[words.indices.to_numpy()], owner.to_numpy()


_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each sequence made of a left and a right part."""
    mixed = (left ^ (left >> _SHIFT)) * _MIX + right
    return mixed ^ (mixed >> np.uint64(32))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, in order; none if there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return words[:0]
    # Runs of 1, 2, 4, ... words are joined to make up n.
    power, span, out, done = words, 1, None, 0
    while True:
        if n & span:
            part = power[done : done + count]
            out = part if out is None else join_hashes(out, part)
            done += span
        if done == n:
            return out
        power = join_hashes(power[:-span], power[span:])
        span *= 2


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the BIGINT column that Spark knows."""
    return pa.array(values.view(np.int64))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
