"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

A file of byte-string ranks becomes a model of the library: each byte is written as a
printable character, and every way to make a token from two shorter ones is a merge at
that token's rank.  Texts are split once per batch and each distinct piece is encoded
once.  Decoding turns the characters back into bytes and joins them before reading them
as UTF-8, so a character whose bytes lie in several tokens comes back whole.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerloom.llm.text import slices, split_pieces
from ledgerloom.llm.token_counts import byte_characters

REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def written(ranks: dict[bytes, int]) -> dict[bytes, str]:
    """Each token as the characters that stand for its bytes."""
    character = {byte: c for c, byte in byte_characters().items()}
    return {token: "".join(character[b] for b in token) for token in ranks}


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> Tokenizer:
    """The library's tokenizer for pieces that are split already."""
    ranks = read_ranks(path)
    name = written(ranks)
    merges = [
        (name[token[:i]], name[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


@functools.lru_cache(maxsize=2)
def load_decoder(path: str) -> list[bytes]:
    """The bytes of each token id, by way of the vocabulary's characters."""
    back, ranks = byte_characters(), read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, name in written(ranks).items():
        table[ranks[token]] = bytes(back[c] for c in name)
    return table


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def decode_lists(ids: pa.ListArray, ranks_file: str) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    table = load_decoder(ranks_file)
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
    return pa.array([b"".join(map(table.__getitem__, values[a:b].tolist())) if v else None
                     for a, b, v in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.binary())


def _as_text(decoded: Column) -> Column:
    return F.make_valid_utf8(decoded.cast("string"))


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of each text: one row per input row with ``id_col`` and ``ids``.

    ``offsets`` adds ``starts`` and ``ends``, the characters that each token covers; tokens
    that share the bytes of one character all cover it.  ``decoded`` adds the columns of
    ``decode``, made from the ids in the same Python worker instead of a second one.  Null
    and empty texts have an empty list; ids may be null or repeat; other columns are ignored.
    Strings that look like special tokens are ordinary text.  ``ranks_file`` must be readable
    on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        tokenizer = load_encoder(ranks_file)
        known: dict[str, bytes] = {}  # ids as 32-bit integers, which join faster than lists
        known_spans: dict[str, list[tuple[int, int]]] = {}
        for batch in slices(batches, 4 << 20):
            split = [split_pieces(t or "") for t in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
                known_spans.clear()
            new = list({p for pieces in split for p in pieces}.difference(known))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                encoded = tokenizer.encode_batch(part) if offsets else tokenizer.encode_batch_fast(part)
                known.update((p, array("i", e.ids).tobytes()) for p, e in zip(part, encoded))
                if offsets:
                    known_spans.update((p, e.offsets) for p, e in zip(part, encoded))
            columns = [batch.column(0), _list_array(
                [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split])]
            if offsets:
                spans = []
                for pieces in split:
                    at, rows = 0, []
                    for p in pieces:
                        rows += [(at + a, at + b) for a, b in known_spans[p]]
                        at += len(p)
                    spans.append(np.array(rows, np.int32).reshape(-1, 2))
                columns += [_list_array([s[:, k] for s in spans]) for k in (0, 1)]
            if decoded:
                columns.append(decode_lists(columns[1], ranks_file))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    types = {"ids": "array<int>"}
    if offsets:
        types |= {"starts": "array<int>", "ends": "array<int>"}
    if decoded:
        types["decoded"] = "binary"
    names = ["id", *types]
    schema = ", ".join([f"id {docs.schema[id_col].dataType.simpleString()}", *(f"{n} {t}" for n, t in types.items())])
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    if decoded:
        out = out.withColumn("decoded_text", _as_text(F.col("decoded")))
    return out.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """Append ``decoded`` (the bytes) and ``decoded_text`` (read as UTF-8) to every row.

    The bytes equal the encoded text's exactly.  In ``decoded_text`` a character cut off at
    either end of a partial list of ids becomes U+FFFD.  A null list gives nulls.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decode_lists(ids, ranks_file)

    as_bytes = F.arrow_udf(run, "binary")
    return encoded.withColumn("decoded", as_bytes(F.col(ids_col))).withColumn("decoded_text", _as_text(F.col("decoded")))
