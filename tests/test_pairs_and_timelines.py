"""Pairs of items, nearest values, cell histories and ISBNs against plain loops.  All rows are made up."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.isbn import isbn13
from ledgerloom.operators import timeline
from ledgerloom.operators.cells import cell_history, live_cells
from ledgerloom.operators.pairs import owned_together
from ledgerloom.operators.timeline import nearest
from ledgerloom.plans.cells import profile_at_company_change
from ledgerloom.sources.files import read_quoted, read_text_files
from ledgerloom.sources.sinks import write_quoted, write_text_files
from ledgerloom.sources.tables import load_external_table


@pytest.mark.parametrize("least,block", [(1, 500), (2, 7), (3, 7), (4, 3)])
def test_pairs_equal_plain_loops(spark, least, block):
    rnd = random.Random(least)
    rows = [(o, f"i{int(rnd.expovariate(0.05))}") for o in range(40) for _ in range(rnd.randrange(12))]
    rows += [(o, f"i{i}") for o in (100, 101, 102) for i in range(60) if rnd.random() < 0.8]
    rows += rows[:20] + [(None, "i1"), (5, None)]
    owners = defaultdict(set)
    for o, i in rows:
        if o is not None and i is not None:
            owners[i].add(o)
    want = {(a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b]))
            for a, b in itertools.combinations(sorted(owners), 2) if len(owners[a] & owners[b]) >= least}
    found = [tuple(r) for r in owned_together(spark.createDataFrame(rows, "o long, i string"), "o", "i", least, block).collect()]
    assert len(found) == len(set(found)) and set(found) == want


@pytest.mark.parametrize("ahead,same,span", list(itertools.product([True, False], [True, False], [25, None])))
def test_nearest_values(spark, ahead, same, span):
    rnd = random.Random(ahead)
    rows = [(rnd.choice(["a", "b", None]), at, rnd.choice([None, at * 10])) for at in rnd.sample(range(-200, 200), 90)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    for k, at, _, near in nearest(df, ["k"], "at", {"near": F.col("v")}, span, ahead, same).collect():
        others = [(a, v) for key, a, v in rows if key == k and v is not None and (a > at if ahead else a < at) | (same and a == at)]
        assert near == ((min if ahead else max)(others)[1] if others else None)


@pytest.mark.parametrize("ahead,same", list(itertools.product([True, False], repeat=2)))
def test_rows_without_a_place_are_the_same_with_and_without_spans(spark, ahead, same):
    rows = [("a", None, 1), ("a", 5, None), ("a", 40, 2), ("b", None, None), ("b", 3, 7), (None, None, 4), (None, 9, None)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    cut, whole = ({tuple(r) for r in nearest(df, ["k"], "at", {"near": F.col("v")}, span, ahead, same).collect()} for span in (25, None))
    assert cut == whole and len(cut) == len(rows)


def test_keys_are_told_apart_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(timeline, "LONGEST_KEY", 30)
    df = spark.range(100).selectExpr("CASE WHEN id < 31 THEN 'long' WHEN id < 61 THEN 'short' WHEN id < 80 THEN NULL ELSE string(id) END AS k", "id")
    short, long = timeline.by_length(df, ["k"])
    assert sorted(r.id for r in long.collect()) == list(range(31))
    assert sorted(r.id for r in short.collect()) == list(range(31, 100))
    assert [d.count() for d in timeline.by_length(df.limit(0), ["k"])] == [0, 0]


# All rows short, some long, all long.
@pytest.mark.parametrize("longest", [50_000, 50, 0])
def test_history_read_at_any_moment_equals_a_replay(spark, monkeypatch, longest):
    monkeypatch.setattr(timeline, "LONGEST_KEY", longest)
    rnd = random.Random(8)
    log = [(rnd.choice("rs"), rnd.choice(["personal", "official", "misc"]), rnd.choice(["q", "w", None]), rnd.randrange(40),
            rnd.choice(["x", " y", None]), rnd.choice(["put", "put", "put", "delete_cell", "delete_family"])) for _ in range(160)]
    log = [(r, f, None if op == "delete_family" else q, s, v if op == "put" else None, op) for r, f, q, s, v, op in log]
    changes = spark.createDataFrame(log, "row_key string, family string, qualifier string, seq long, value string, op string")
    history = cell_history(changes, ["personal", "official"], span=7).collect()
    for moment in (0, 7, 13, 20, 39, 60):
        live = {(r.row_key, r.family, r.qualifier, r.value, r.valid_from) for r in history
                if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)}
        assert live == {tuple(r) for r in live_cells(changes.where(F.col("seq") <= moment), ["personal", "official"]).collect()}
    deletes = {(r, f, s) for r, f, _, s, _, op in log if op == "delete_family"} | {(r, f, q, s) for r, f, q, s, _, op in log if op == "delete_cell"}
    for r in history:
        ended = {(r.row_key, r.family, r.valid_to), (r.row_key, r.family, r.qualifier, r.valid_to)} & deletes
        assert r.ended_by == (None if r.valid_to is None else "delete" if ended else "put")


def test_history_of_short_rows_moves_the_changes_once(spark):
    changes = spark.createDataFrame([("r", "personal", "q", 1, "x", "put"), ("r", "personal", None, 2, None, "delete_family")],
                                    "row_key string, family string, qualifier string, seq long, value string, op string")
    plan = cell_history(changes, ["personal"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_profiles_of_short_and_long_rows(spark, scratch, monkeypatch):
    rnd = random.Random(3)
    cells = [("official", "company"), ("official", "degree"), ("personal", "city")]
    log = [(r, *rnd.choice(cells), seq, rnd.choice(["x", " y", None]), rnd.choice(["put", "put", "put", "delete_cell", "delete_family"]))
           for r, n in (("long", 90), ("short", 30), ("one", 1)) for seq in rnd.sample(range(200), n)]
    spark.createDataFrame([(r, f, None if op == "delete_family" else q, s, v if op == "put" else None, op) for r, f, q, s, v, op in log],
                          "row_key string, family string, qualifier string, seq long, value string, op string").write.parquet(f"{scratch}/cell_changes.parquet")

    def value(row, cell, moment):
        at = [(s, op, v) for r, f, q, s, v, op in log if r == row and f == cell[0] and s <= moment and (q == cell[1] or op == "delete_family")]
        return max(at)[2] if at and max(at)[1] == "put" else None

    want = {(r, s, v, value(r, cells[2], s), value(r, cells[1], s), value(r, cells[0], s - 1)) for r, _, q, s, v, op in log if op == "put" and q == "company"}
    for longest in (50_000, 35, 0):  # all rows short, one long, all long
        monkeypatch.setattr(timeline, "LONGEST_KEY", longest)
        found = profile_at_company_change(spark, scratch, span=7)
        if longest == 50_000:
            assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert {tuple(r) for r in found.collect()} == want


def test_isbn_spellings(spark):
    texts = {
        "0306406152": "9780306406157", "0-306-40615-2": "9780306406157", ' "0306406152"': "9780306406157", "978-0-306-40615-7": "9780306406157",
        "080442957X": "9780804429573", "080442957x": "9780804429573", "0306406153": None, "9780306406158": None, "97803064061": None,
        "X306406152": None, "": None, "９７８0306406157": None, "9790060115615": "9790060115615", "9770306406157": None, "0000000000": "9780000000002"}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", isbn13("t").alias("n")).collect()
    assert {r.t: r.n for r in found} == texts


VALUES = [" lead", "trail ", 'quo"te', "tab\there", "semi;colon", "", None, "ß é 書", "\\N", "NULL", "two\nlines", "cr\r\nx", "lone\rcr",
          "\\n", "\\\n\\", 'end"\n', '"', '";"', "\n", "\\", "#c", 'a\\"b', "é"]


def test_exports_and_external_tables_keep_every_text(spark, scratch):
    df = spark.createDataFrame([(v, i, v) for i, v in enumerate(VALUES * 2)], "v string, i int, w string").repartition(3)
    write_quoted(df, f"{scratch}/quoted")
    load_external_table(spark, df, "ledgerloom.t_texts", f"{scratch}/external")
    for back in (read_quoted(spark, f"{scratch}/quoted", df.schema), spark.table("ledgerloom.t_texts"),
                 read_quoted(spark, f"{scratch}/external", df.schema, "\t", header=False)):
        rows = {r.i: (r.v, r.w) for r in back.collect()}
        assert back.count() == len(rows) == len(VALUES) * 2 and all(rows[i] == (v, v) for i, v in enumerate(VALUES * 2))


def test_text_files_keep_names_and_order(spark, scratch):
    lines = [(f"dir/{f} 1=%.txt", n, f"{f}\t{n}\r" if n % 3 else "") for f in ("007", "b", "é") for n in range(1, 30)]
    write_text_files(spark.createDataFrame(lines, "file_name string, line_no long, value string").repartition(4), scratch)
    back = defaultdict(list)
    for r in read_text_files(spark, scratch).collect():
        back[r.file_name].append(r.value)
    want = defaultdict(list)
    for f, _, v in sorted(lines):
        want[f].append(v)
    assert back == want
    write_text_files(spark.createDataFrame([], "file_name string, line_no long, value string"), f"{scratch}-none")
    assert read_text_files(spark, f"{scratch}-none").collect() == []
