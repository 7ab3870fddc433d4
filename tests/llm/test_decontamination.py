"""Benchmark windows against a search over every position."""

import random
import re

from ledgerloom.llm import decontamination


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(10, len(p))
            windows = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p and item is not None else ()
            for i in range(len(w) - size + 1) if windows else ():
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    # Random words made up for the test; some items and documents share passages.
    draw = random.Random(5)
    say = lambda n: " ".join(draw.choices(["Ab", "cd-", "é", "42", "X", "yz.", "word", "over"], k=n))
    items = [(i, say(draw.choice([1, 3, 4, 5, 7, 9, 10, 11, 30, 60]))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "..."), (None, "lost item"), (43, items[9][1]), (9, items[8][1])]
    docs = [(i, say(draw.randint(0, 80)) + " " + (items[i % 40][1] if i % 3 else "") + "," + say(5)) for i in range(120)]
    docs += [(200, None), (201, ""), (None, items[8][1] * 3), (5, docs[5][1]), (5, docs[5][1]), (202, "x " * 30_000)]
    left = spark.createDataFrame([(*d, "z", 1) for d in docs], "doc_id long, text string, items string, n_words int")
    right = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(left, right).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == brute(docs, items)
    assert {r["n_hit"] for r in decontamination.find_items(left, right.limit(0)).collect()} == {0}
    assert decontamination.find_items(left.limit(0), right).count() == 0
