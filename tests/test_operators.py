"""Operators against brute-force Python on small hand-made inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import average_histogram, histogram_quantile, profile_bands
from ledgerloom.operators.cells import CellState, cells_to_rows, live_cells, rows_to_cells
from ledgerloom.operators.joins import dimension_totals, enrich
from ledgerloom.operators.ranking import best_per_group, flag_leader, top_n
from ledgerloom.operators.rows import assign_band, classify_extremes, concat_fields

FAMILIES = ("personal", "official")


def test_best_per_group_orders_and_ties(spark):
    rows = [
        ("a", 5, "x", 1), ("a", 5, "w", 2), ("a", 3, "v", 3),
        ("b", None, "z", 4), ("b", -1, "y", 5), ("b", -1, "a", 6),
        ("c", None, "q", 7),
    ]
    df = spark.createDataFrame(rows, "g string, score int, name string, id int")
    out = best_per_group(df, ["g"], [("score", "desc"), ("name", "asc")], ["id"])
    got = {r["g"]: (r["score"], r["name"], r["id"]) for r in out.collect()}
    assert got == {"a": (5, "w", 2), "b": (-1, "a", 6), "c": (None, "q", 7)}


def test_flag_leader_single_row_ties_to_smallest_key(spark):
    df = spark.createDataFrame([("US", 4), ("Europe", 4), ("us", 1)], "origin string, n long")
    got = {r["origin"]: r["is_leader"] for r in flag_leader(df, "origin", "n").collect()}
    assert got == {"US": False, "Europe": True, "us": False}


def test_top_n_ranks(spark):
    df = spark.createDataFrame([(w, n) for w, n in [("b", 3), ("a", 3), ("c", 9), ("d", 1)]], "w string, n long")
    out = top_n(df, 3, [F.col("n").desc(), F.col("w").asc()]).orderBy("rank").collect()
    assert [(r["rank"], r["w"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_average_histogram_buckets_and_unrated(spark):
    items = spark.createDataFrame([("i1",), ("i2",), ("i3",), ("i4",)], "k string")
    stats = spark.createDataFrame([("i1", 79, 10), ("i2", 0, 3), ("i3", 20, 2), ("zz", 50, 5)], "k string, s long, n long")
    got = {r["bucket"]: r["n_items"] for r in average_histogram(items, stats, "k", "s", "n").collect()}
    assert got == {7: 1, 0: 2, 10: 1}


def test_histogram_quantile_matches_sorted_rank(spark):
    rng = random.Random(5)
    raw = [(g, rng.randint(1, 10)) for g in range(6) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(raw, "g int, v int")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {r["g"]: (r["p"], r["_n"]) for r in histogram_quantile(hist, ["g"], "v", "w", 0.5, "p").collect()}
    for g in range(6):
        vals = sorted(v for gg, v in raw if gg == g)
        if vals:
            assert got[g] == (vals[math.ceil(0.5 * len(vals)) - 1], len(vals))


def test_profile_bands_includes_both_ends_and_empty(spark):
    df = spark.createDataFrame([(v,) for v in [10, 50, -3, 11, 49, None]], "v int")
    assert tuple(profile_bands(df, "v").first()) == (2, 1, 2)
    assert tuple(profile_bands(df.where("false"), "v").first()) == (0, 0, 0)


def test_bands_labels_and_concat(spark):
    df = spark.createDataFrame([(20, 41.0, 9.0, "a", None, ""), (21, 42.0, 8.0, None, None, None),
                                (51, 43.0, 2.0, "x", "y", "z"), (None, None, 1.0, "p", "q", None)],
                               "age int, mx double, mn double, a string, b string, c string")
    df = assign_band(df, "age", [(20, "le20"), (50, "le50")], "gt50")
    df = classify_extremes(df, "mx", "mn")
    df = concat_fields(df, ["a", "b", "c"], "joined", ", ")
    assert [r["band"] for r in df.collect()] == ["le20", "le50", "gt50", None]
    assert [r["joined"] for r in df.collect()] == ["a, ", "", "x, y, z", "p, q"]
    rows = df.select("label", "reading").collect()
    assert [(r[0], r[1]) for r in rows] == [(None, None), (None, None), ("hot", 43.0), ("cold", 1.0)]
    assert [r[0] for r in concat_fields(spark.createDataFrame([("a", None, "")], "a string, b string, c string"),
                                        ["a", "b", "c"], "o", ", ").select("o").collect()] == ["a, "]


def test_enrich_keeps_every_fact_and_totals(spark):
    fact = spark.createDataFrame([("1", 5), ("1", 7), ("9", 1), (None, 2)], "k string, amt int")
    dim = spark.createDataFrame([("1", "one"), ("2", "two")], "k string, name string")
    for strategy in ("auto", "merge", "broadcast"):
        out = enrich(fact, dim, "k", strategy).collect()
        assert sorted((r["k"] or "", r["amt"], r["name"] or "") for r in out) == [
            ("", 2, ""), ("1", 5, "one"), ("1", 7, "one"), ("9", 1, "")
        ]
    tot = {r["k"]: (r["n"], r["total"]) for r in dimension_totals(dim, fact.where("k IS NOT NULL"), "k", "amt").collect()}
    assert tot == {"1": (2, 12), "2": (0, 0), "9": (1, 1)}


def _replay(changes):
    """Brute force: the merge rule evaluated cell by cell in plain Python."""
    puts, dels, fdels = {}, {}, {}
    for rk, fam, q, seq, val, op in changes:
        if fam not in FAMILIES:
            continue
        if op == "put":
            cur = puts.get((rk, fam, q))
            if cur is None or (seq, val) > cur:
                puts[(rk, fam, q)] = (seq, val)
        elif op == "delete_cell":
            dels[(rk, fam, q)] = max(dels.get((rk, fam, q), seq), seq)
        else:
            fdels[(rk, fam)] = max(fdels.get((rk, fam), seq), seq)
    live = {}
    for (rk, fam, q), (seq, val) in puts.items():
        if seq > dels.get((rk, fam, q), -1) and seq > fdels.get((rk, fam), -1):
            live[(rk, fam, q)] = (val, seq)
    return live


def _random_changes(rng, n):
    # Made-up change log: a few rows, both declared families and an undeclared one.
    out = []
    for i in range(n):
        rk = f"emp-{rng.randint(0, 3)}"
        fam = rng.choice(["personal", "official", "misc"])
        q = rng.choice(["name", "city"])
        seq = rng.randint(1, 30)
        op = rng.choice(["put", "put", "put", "delete_cell", "delete_family"])
        val = f" v{rng.randint(0, 5)}" if op == "put" else None
        out.append((rk, fam, None if op == "delete_family" else q, seq, val, op))
    return list(dict.fromkeys(out))


SCHEMA = "row_key string, family string, qualifier string, seq long, value string, op string"


def test_cells_merge_matches_replay_in_any_batch_order(spark):
    rng = random.Random(11)
    changes = _random_changes(rng, 60)
    expected = _replay(changes)
    once = live_cells(spark.createDataFrame(changes, SCHEMA), FAMILIES).collect()
    assert {(r["row_key"], r["family"], r["qualifier"]): (r["value"], r["seq"]) for r in once} == expected
    # Split into batches in a shuffled order, and apply one batch twice.
    shuffled = changes[:]
    rng.shuffle(shuffled)
    batches = [shuffled[i:i + 17] for i in range(0, len(shuffled), 17)]
    batches.insert(2, batches[1])
    state = None
    for b in batches:
        part = CellState.from_changes(spark.createDataFrame(b, SCHEMA), FAMILIES)
        state = part if state is None else state.merge(part)
    merged = state.live().collect()
    assert {(r["row_key"], r["family"], r["qualifier"]): (r["value"], r["seq"]) for r in merged} == expected


def test_rows_to_cells_and_back(spark):
    people = spark.createDataFrame([(1, "Ann", " Annie", None), (2, None, "", "Oslo")],
                                   "id long, name string, nick string, city string")
    mapping = {"name": ("personal", "name"), "nick": ("official", "name"), "city": ("personal", "city")}
    cells = rows_to_cells(people, F.col("id"), mapping)
    assert sorted(tuple(r) for r in cells.collect()) == [
        ("1", "official", "name", " Annie"), ("1", "personal", "name", "Ann"),
        ("2", "official", "name", ""), ("2", "personal", "city", "Oslo"),
    ]
    back = cells_to_rows(cells.withColumn("seq", F.lit(1)), {"n": ("personal", "name"), "c": ("personal", "city")})
    assert sorted(tuple(r) for r in back.collect()) == [("1", "Ann", None), ("2", None, "Oslo")]
