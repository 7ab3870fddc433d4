"""Token counts and encodings against the libraries of the vocabularies."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import Row
from tokenizers import Tokenizer

from ledgerloom.llm import byte_bpe, text, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
JSON = os.path.join(FOLDER, "byte_bpe_50k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def odd_texts():
    # Random strings made up for the test: repeats, white space, scripts, emoji, special strings.
    draw = random.Random(3)
    alphabet = list("aaabbe  \n\t.,'sd1209éßñ") + ["the ", " in", "'ll", "՘", " ", "漢字", "🙂", "\x1c", "\x85"]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(300)]
    texts += ["a" * n for n in range(1, 40)] + ["ab" * 25 + "a", " " * 70, "‍́"]
    return [None, "", "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "word " * 20_000, "z" * 3_000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens string")


def test_counts_equal_the_library(docs):
    library = Tokenizer.from_file(JSON)
    counted = {r["doc_id"]: r for r in token_counts.count_tokens(docs, JSON).collect()}
    assert len(counted) == docs.count()
    for i, t in enumerate(odd_texts()):
        assert counted[i]["n_tokens"] == len(library.encode(t or "", add_special_tokens=False).ids), repr(t)[:80]
        assert counted[i]["n_bytes"] == len((t or "").encode())


def test_ids_equal_the_library_and_decode_exactly(docs):
    library = tiktoken.Encoding("own", pat_str=text.PIECE_PATTERN,
                                mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS, offsets=True), RANKS).collect()
    at_once = byte_bpe.encode(docs, RANKS, decoded=True).select("doc_id", "ids", "decoded", "decoded_text")
    assert {r[0]: r for r in at_once.collect()} == {r[0]: r for r in (
        Row(doc_id=r["doc_id"], ids=r["ids"], decoded=r["decoded"], decoded_text=r["decoded_text"]) for r in rows)}
    texts = odd_texts()
    assert len(rows) == len(texts)
    for r in rows:
        t = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(t), repr(t)[:80]
        assert bytes(r["decoded"]) == t.encode() and r["decoded_text"] == t
        covered = {c for a, b in zip(r["starts"], r["ends"]) for c in range(a, b)}
        assert covered == set(range(len(t)))


def test_part_of_a_character_is_marked(spark):
    ids = byte_bpe.encode(spark.createDataFrame([(1, "🙂")], "doc_id int, text string"), RANKS).first()["ids"]
    assert len(ids) > 1
    cut = spark.createDataFrame([(ids[:1],), (None,)], "ids array<int>")
    first, second = byte_bpe.decode(cut, RANKS).collect()
    assert "�" in first["decoded_text"] and second["decoded"] is None


def test_empty_table(docs):
    assert token_counts.count_tokens(docs.limit(0), JSON).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), RANKS), RANKS).count() == 0
