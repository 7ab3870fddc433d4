"""Top-k search against all products computed at once."""

import numpy as np
import pytest

from ledgerloom.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, ask, k):
    usable = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in usable:
        if ask(q):
            best = sorted((-int(usable[q] @ usable[i]), i) for i in usable if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("size,blocks", [(700, 65_536), (700, 100), (3, 65_536), (0, 65_536)])
def test_equals_brute_force(spark, monkeypatch, size, blocks):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", blocks)
    random = np.random.default_rng(size + blocks)
    centres = random.normal(0, 0.12, (5, 24))
    vectors = centres[random.integers(0, 5, size)] + random.normal(0, 0.05, (size, 24))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    if size > 10:
        rows[7], rows[8] = (7, None), (8, [None] * 24)
        rows[9], rows[10] = (9, [float("nan")] * 24), (10, [float("inf")] * 24)
        rows[11], rows[12] = (11, rows[20][1]), (12, rows[20][1])  # ties
        rows[13] = (13, [0.0] * 24)
        rows.append((None, rows[1][1]))
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = vector_search.top_k(table.filter("vec_id % 20 = 0 or vec_id = 13"), table, k=5).collect()
    assert {tuple(r) for r in found} == brute(rows, lambda i: i % 20 == 0 or i == 13, 5)
    assert len(found) == len(set(found))


def test_wide_vectors_make_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELLS_PER_BLOCK", 1000)
    random = np.random.default_rng(3)
    # One vector is wider than a whole block may be.
    rows = [(i, random.normal(0, 0.2, 1500 if i == 7 else 300).astype(np.float32).tolist()) for i in range(40)] + [(90, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    blocks = vector_search.packed(vector_search.quantised(table.coalesce(1), "vec_id", "embedding", 256), 65_536).collect()
    assert max(len(b["ids"]) // 8 for b in blocks) == 3 and sum(len(b["ids"]) // 8 for b in blocks) == 41
    found = vector_search.top_k(table.filter("vec_id = 20"), table, k=3).collect()
    floor = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows}
    product = {i: int(v[:300] @ floor[20][: len(v)]) for i, v in floor.items() if i != 20}
    assert [(r["vec_id"], r["score"]) for r in found] == sorted(product.items(), key=lambda p: (-p[1], p[0]))[:3]
