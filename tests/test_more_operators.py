"""The remaining row, join, aggregate and ranking operators on hand-made rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.aggregates import (
    frequency_above,
    frequency_where,
    frequency_with_leader,
    key_stats,
    one_per_key,
    word_count,
)
from ledgerloom.operators.joins import attach_average, decode, inner_join
from ledgerloom.operators.ranking import in_input_order, most_frequent, take_rows, top_per_group
from ledgerloom.operators.rows import filter_in, filter_pattern, filter_threshold, project, split_by_parity
from ledgerloom.sources.files import read_fixed_width, read_quoted


def test_projection_and_filters(spark):
    df = spark.createDataFrame([("a", "US", 19.89), ("b", "us ", 20.03), ("c", "Japan", 20.0)],
                               "name string, origin string, amount double")
    assert [tuple(r) for r in project(df, {"n": 0, "o": "origin"}).collect()] == [
        ("a", "US"), ("b", "us "), ("c", "Japan")
    ]
    assert [r["name"] for r in filter_threshold(df, "amount", "<=", 20).collect()] == ["a", "c"]
    assert [r["name"] for r in filter_in(df, "origin", ["us", "japan"], ignore_case=True).collect()] == ["a", "c"]
    assert [r["name"] for r in filter_in(df, "origin", ["US"]).collect()] == ["a"]
    years = spark.createDataFrame([("2002",), ("2002 ",), ("2002\n",), ("１９９９",), ("1376",)], "y string")
    assert [r["y"] for r in filter_pattern(years, "y", r"\A[0-9]{4}\z").collect()] == ["2002", "1376"]


def test_parity_split_writes_three_sets(spark, scratch):
    df = spark.createDataFrame([(1, "4"), (2, "-3"), (3, "x"), (4, None), (5, "0")], "id int, s string")
    routed = split_by_parity(df, "s")
    routed.write.partitionBy("route").parquet(scratch + "/sets")
    names = sorted(os.listdir(scratch.replace("file:", "") + "/sets"))
    assert [n for n in names if n.startswith("route=")] == ["route=even", "route=odd", "route=other"]
    assert {r["id"]: r["route"] for r in routed.collect()} == {1: "even", 2: "odd", 3: "other", 4: "other", 5: "even"}


def test_frequencies_and_stats(spark):
    df = spark.createDataFrame([(4, 2300.0), (4, 2500.0), (6, 0.0), (8, 1800.0), (3, 2499.0), (4, None)],
                               "cyl int, weight double")
    assert {r["cyl"]: r["n"] for r in frequency_where(df, "cyl", [3, 4, 6], F.col("weight") < 2500).collect()} == {
        4: 1, 6: 1, 3: 1
    }
    assert {r["weight"]: r["n"] for r in frequency_above(df, "weight", 2300).collect()} == {2500.0: 1, 2499.0: 1}
    stats = {r["cyl"]: tuple(r)[1:] for r in key_stats(df, ["cyl"], "weight").collect()}
    assert stats[4] == (3, 4800.0, 2500.0, 2300.0)
    lead = {r["cyl"]: (r["n"], r["is_leader"]) for r in frequency_with_leader(df, "cyl").collect()}
    assert lead[4] == (3, True) and sum(v[1] for v in lead.values()) == 1
    top = most_frequent(df, "cyl").collect()
    assert [tuple(r) for r in top] == [(4, 3)]
    assert most_frequent(df.where("false"), "cyl").count() == 0


def test_one_per_key_and_windowed_top(spark):
    df = spark.createDataFrame([("d1", 3, 40.0), ("d1", 1, 42.5), ("d2", 7, 10.0), ("d1", 2, 39.0)],
                               "day string, line int, t double")
    assert {r["day"]: (r["line"], r["t"]) for r in one_per_key(df, ["day"], ["line"]).collect()} == {
        "d1": (1, 42.5), "d2": (7, 10.0)
    }
    top2 = top_per_group(df, ["day"], [F.col("t").desc(), F.col("line").asc()], n=2, rank_col="rank")
    assert sorted((r["day"], r["rank"], r["line"]) for r in top2.collect()) == [
        ("d1", 1, 1), ("d1", 2, 3), ("d2", 1, 7)
    ]
    assert [r["line"] for r in take_rows(df, 2, order_by=["line"]).collect()] == [1, 2]


def test_joins(spark):
    items = spark.createDataFrame([("b1",), ("b2",), ("b3",)], "isbn string")
    ratings = spark.createDataFrame([("b1", 8), ("b1", 0), ("b2", None), ("zz", 5)], "isbn string, rating int")
    got = {r["isbn"]: (r["n"], r["mean"]) for r in attach_average(items, ratings, "isbn", "rating").collect()}
    assert got == {"b1": (2, 4.0), "b2": (0, None), "b3": (0, None)}
    facts = spark.createDataFrame([("FLS", 1), ("HYP ", 2), ("XXX", 3), ("FLS", 4)], "code string, id int")
    lookup = spark.createDataFrame([("FLS", "Flagship"), ("HYP", "Hyper")], "code string, description string")
    dec = {r["id"]: r["description"] for r in decode(facts, "code", lookup, "code", "description").collect()}
    assert dec == {1: "Flagship", 2: None, 3: None, 4: "Flagship"}
    inner = inner_join(facts, lookup, "code", ["id", "description"]).collect()
    assert sorted(r["id"] for r in inner) == [1, 4]


def test_quoted_and_fixed_width_reads(spark, scratch):
    base = scratch.replace("file:", "")
    os.makedirs(base + "/q")
    # Made-up quoted export: a separator and a doubled quote inside quoted fields.
    with open(base + "/q/books.csv", "w") as fh:
        fh.write('"ISBN";"Title";"Year"\n"0001";"Tea; and ""Sympathy""";"2002"\n"0002";"Plain";"1999"\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ["isbn", "title", "year"]])
    rows = [tuple(r) for r in read_quoted(spark, base + "/q", schema).collect()]
    assert sorted(rows) == [("0001", 'Tea; and "Sympathy"', "2002"), ("0002", "Plain", "1999")]
    lines = spark.createDataFrame(
        [("w", 1, "10000 20100101" + " " * 25 + "  42.5" + "  " + "   8.0"), ("w", 2, "short")],
        "file_name string, line_no long, value string",
    )
    cut = read_fixed_width(lines, [("station", 1, 5), ("day", 7, 8), ("mx", 40, 6), ("mn", 48, 6)], 53)
    assert [tuple(r) for r in cut.collect()] == [("w", 1, "10000", "20100101", "  42.5", "   8.0")]


def test_word_count_and_file_order(spark):
    # Made-up lines with mixed separators and punctuation.
    lines = spark.createDataFrame([("b", 2, "end. End\tend"), ("a", 10, "the  the"), ("a", 9, "")],
                                  "file_name string, line_no long, value string")
    assert {r["word"]: r["n"] for r in word_count(lines).collect()} == {"end.": 1, "End": 1, "end": 1, "the": 2}
    assert [(r["file_name"], r["line_no"]) for r in in_input_order(lines).collect()] == [("a", 9), ("a", 10), ("b", 2)]


def test_broadcast_only_within_bounds(spark):
    from ledgerloom.operators.joins import broadcast_if_small

    small = spark.createDataFrame([(i, "x" * 10) for i in range(50)], "k int, v string")

    def plan(df):
        return df._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan(broadcast_if_small(small, 100)).lower()
    assert "broadcast" not in plan(broadcast_if_small(small, 10)).lower()
    assert "broadcast" not in plan(broadcast_if_small(small, 100, max_bytes=100)).lower()
