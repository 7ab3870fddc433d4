"""Linked vectors against all cosines computed at once."""

import numpy as np
import pytest

from ledgerloom.llm import vector_links
from ledgerloom.llm.vector_links import close_stretches, connected, link_vectors, unit_rows

SCHEMA = "vec_id long, embedding array<{}>, label string, key int, n string"


def brute(rows, cosine, kind):
    usable = {i: np.array(v, kind).astype(float) for i, (_, v, label) in enumerate(rows)
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    linked = {i: set() for i in range(len(rows))}
    for i, x in usable.items():
        for j, y in usable.items():
            if i != j and rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                linked[i].add(j)
    out = set()
    for i, (own, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out.add((own, len(linked[i]), least, own == least))
    return out


def made_up(n, kind, seed):
    """Made-up vectors: a crowd of near copies, equal ones, chains, other lengths and unusable ones."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(0, 1, (8, 12))
    rows = []
    for i in range(n):
        spread = rnd.choice([0.02, 0.15, 0.4])
        centre = centres[0] if i % 3 == 0 else centres[rnd.integers(8)]
        v = (centre + rnd.normal(0, spread, 12)).astype(kind)
        rows.append((i, v.tolist(), rnd.choice(["a", "a", "b"])))
    rows += [(n + i, rows[9][1], rows[9][2]) for i in range(40)]
    n = len(rows)
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, rows[9][1][:5], rows[9][1][:5], [1.0], [2.0]]
    rows += [(n + i, v, "a") for i, v in enumerate(odd)] + [(n + 20, rows[9][1], None), (n + 21, (np.array(rows[9][1]) * 4).tolist(), rows[9][2])]
    return rows


@pytest.mark.parametrize("kind,block", [("float32", 1 << 20), ("float64", 1 << 11)])
def test_equals_all_cosines(spark, monkeypatch, kind, block):
    monkeypatch.setattr(vector_links, "BLOCK_BYTES", block)
    monkeypatch.setattr(vector_links, "LEAF", 16)
    rows = made_up(500, kind, block)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA.format("float" if kind == "float32" else "double"))
    found = [tuple(r) for r in link_vectors(table.repartition(5)).collect()]
    assert len(found) == len(rows) and set(found) == brute(rows, 0.98, kind)


def test_rows_without_id_and_empty_table(spark):
    schema = SCHEMA.format("float")
    found = link_vectors(spark.createDataFrame([(None, [1.0], "a", 1, ""), (4, [1.0], "a", 1, "")], schema)).collect()
    assert {tuple(r) for r in found} == {(None, 0, None, None), (4, 0, 4, True)}
    assert link_vectors(spark.createDataFrame([], schema)).collect() == []


def test_skipping_loses_no_link(monkeypatch):
    monkeypatch.setattr(vector_links, "LEAF", 8)
    rnd = np.random.default_rng(1)
    units = unit_rows(rnd.normal(0, 1, (200, 3)))
    units = units[np.lexsort(np.floor(units / 0.2).T[::-1])]
    met = np.zeros((200, 200), bool)
    for a, c, linked in close_stretches(units, units, units[:, :2], units[:, :2], 0.98):
        met[a : a + len(linked), c : c + linked.shape[1]] |= linked
    assert (met == (units @ units.T >= 0.98)).all()
    roots = connected([(0, 0, met)], 200)
    assert all(roots[i] == roots[j] for i, j in zip(*np.nonzero(met)))
