"""Document classes against a comparison of all pairs."""

import random
import re

import pytest

from ledgerloom.llm import components, jaccard_join


def shingles(text):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets, root = [(i, shingles(t)) for i, t in rows], {}
    label = {i: i for i, _ in rows}
    for _ in rows:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
        if not changed:
            break
    return {i: (len(s), label[i]) for i, s in sets}


def made_up(seed):
    # Random texts, a template filled in differently, a chain of edits and copies, for the test.
    draw = random.Random(seed)
    say = lambda n: [draw.choice("abcdefghij") + str(draw.randint(0, 30)) for _ in range(n)]
    texts = [say(draw.randint(0, 60)) for _ in range(40)]
    template = say(60)
    texts += [say(draw.randint(1, 14)) + template + say(draw.randint(0, 8)) for _ in range(50)]
    chain = say(80)
    for _ in range(25):
        chain = chain[draw.randint(0, 3) :] + say(draw.randint(0, 4))
        texts.append(chain)
    texts += [draw.choice(texts) for _ in range(20)]
    texts += [t[:-1] for t in texts[:10]]
    draw.shuffle(texts)
    rows = [(i * 3, ("A b " if i % 7 == 0 else "") + draw.choice([" ", "\n", "\t "]).join(t)) for i, t in enumerate(texts)]
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "w " * 30_000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up(seed)
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n int, key int")
    found = jaccard_join.link_documents(table).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute(rows)


def test_one_document_of_each_class_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (2, text), (None, text), (7, None), (8, None), (2, text)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, component_id string")
    kept = jaccard_join.keep_one_per_class(table)
    assert kept.columns == table.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "2", "7", "8", "None"]
    assert jaccard_join.link_documents(table.limit(0)).count() == 0


def test_components(spark, scratch):
    # A long path, a star and a triangle.
    edges = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(1, 40)] + [(900, 901), (901, 902), (902, 900)]
    random.Random(1).shuffle(edges)
    found = components.components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()
    assert {r["node"]: r["root"] for r in found} == (
        {i: 0 for i in range(1, 101)} | {500 + i: 500 for i in range(1, 40)} | {901: 900, 902: 900})
    assert len(found) == 141
