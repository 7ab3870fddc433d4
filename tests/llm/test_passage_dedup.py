"""Shared passages against a search over every window."""

import random

import pyarrow as pa

from ledgerloom.llm import passage_dedup
from ledgerloom.llm.text import WordHashes


def brute(rows, size):
    words = [(i, (t or "").lower().split()) for i, t in rows]
    homes = {}
    for n, (i, w) in enumerate(words):
        for at in range(len(w) - size + 1):
            homes.setdefault(tuple(w[at : at + size]), set()).add((n, i))
    out = []
    for i, w in words:
        spans = []
        for at in range(len(w) - size + 1):
            found = homes[tuple(w[at : at + size])]
            if len(found) > 1:
                if spans and at <= spans[-1][1]:
                    spans[-1][1] = at + size
                else:
                    ids = [d for _, d in found if d is not None]
                    spans.append([at, at + size, min(ids) if ids else None])
        out += [(i, *s) for s in spans]
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    # Random words made up for the test, with shared passages of 9 to 40 words.
    draw = random.Random(4)
    say = lambda n: " ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    shared = [say(n) for n in (9, 19, 20, 21, 25, 40)]
    rows = [(i, " ".join([say(draw.randint(0, 30)), draw.choice(shared), say(draw.randint(0, 9)), draw.choice(shared).upper()]))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "again " * 300), (103, rows[0][1]), (None, rows[1][1]), (5, rows[5][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    found = passage_dedup.repeated_passages(table, min_words=20).collect()
    assert sorted(map(tuple, found), key=str) == brute(rows, 20)
    assert passage_dedup.repeated_passages(table.limit(0)).count() == 0


def test_texts_hashed_together_equal_single_texts():
    # Odd white space, letters and bytes, made up for the test.
    texts = [b"  Two words\t", None, b"", b" \n ", b"a\x0bb\x0cC\rd\x1ce", "É\u00a0x É".encode(), b"\xff\xfe words", b"two"]
    for column in (pa.array(texts, pa.binary()), pa.array([b"cut off", *texts], pa.large_binary())[1:]):
        hashes, owner = WordHashes.of_texts(column)
        single = [(i, h) for i, t in enumerate(texts) for h in WordHashes().of((t or b"").lower().split()).tolist()]
        assert list(zip(owner.tolist(), hashes.tolist(), strict=True)) == single


def test_windows_end_with_their_text(spark):
    # The middle of the first text, made up for the test, also comes about where two other texts meet.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:30])), (3, " ".join(words[30:])), (4, None), (5, " ".join(words[5:30]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = passage_dedup.repeated_passages(table, min_words=20).collect()
    assert sorted(map(tuple, found)) == brute(rows, 20)
