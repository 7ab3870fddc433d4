"""Token counts of a byte-level BPE vocabulary by rank-synchronous array merging.

Pre-tokens not met before are laid out as one ragged numpy array of symbols.  Each step
finds every sequence's lowest-ranked adjacent pair and merges all its occurrences in all
sequences at once; a sequence without a mergeable pair is finished, and its surviving
symbols are its tokens.  Work stays inside the scan's tasks: nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices, split_pieces

NEVER = np.int32(2**31 - 1)
REMEMBERED = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Ranked pairs of symbols, looked up for whole arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, merged = (
            np.array([vocabulary[f(p)] for p in pairs], np.int64)
            for f in (lambda p: p[0], lambda p: p[1], lambda p: p[0] + p[1])
        )
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged[order]
        self.symbols = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.symbols[byte] = vocabulary[character]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if the pair doesn't merge) and place in the table of each pair."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), at

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols that survive in each non-empty byte string."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        rank, place = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int64)
        stale = np.arange(len(symbols))
        while len(symbols):
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            rank[stale], place[stale] = self.find(symbols[stale], symbols[stale + 1])
            rank[stale[owner[stale] != owner[stale + 1]]] = NEVER
            rank[-1] = NEVER
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(rank, starts)
            finished = lowest == NEVER
            if finished.any():
                counts[owner[starts[finished]]] = sizes[finished]
                going = np.repeat(~finished, sizes)
                symbols, owner, rank, place = (x[going] for x in (symbols, owner, rank, place))
                lowest, sizes = lowest[~finished], sizes[~finished]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run such as "aaaa" every second pair merges, from the left.
            first = np.r_[True, np.diff(hit) != 1]
            run = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[place[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, owner, rank, place = (x[keep] for x in (symbols, owner, rank, place))
            now = hit - np.arange(len(hit))
            stale = np.r_[now, now - 1]
        return counts


@functools.lru_cache(maxsize=2)
def load(path: str) -> tuple[Merges, list[str]]:
    """The merges of a ``tokenizer.json`` file and the strings that are tokens of their own."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model = settings["model"]
    vocabulary = model["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
    return Merges(vocabulary, model["merges"]), [t["content"] for t in settings["added_tokens"]]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of each text as the vocabulary's own library counts them.

    Returns one row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    Null and empty texts have no bytes and no tokens; ids may be null or repeat; other
    columns are ignored.  A special token's string inside a text counts as one token.
    ``tokenizer_file`` must be readable at the same path on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, special = load(tokenizer_file)
        apart = regex.compile("|".join(map(regex.escape, special))) if special else None
        known: dict[str, int] = {}
        for batch in slices(batches, 4 << 20):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            split, extra = [], []
            for text in texts:
                parts = apart.split(text) if apart and apart.search(text) else [text]
                split.append([p for part in parts for p in split_pieces(part)])
                extra.append(len(parts) - 1)
            if len(known) > REMEMBERED:
                known.clear()
            new = list({p for pieces in split for p in pieces}.difference(known))
            if new:
                known.update(zip(new, merges.count([p.encode() for p in new]).tolist()))
            n_tokens = [sum(map(known.__getitem__, p)) + more for p, more in zip(split, extra)]
            n_bytes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
