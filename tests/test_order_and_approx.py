"""Ordered outputs keep their order; approximate jobs stay within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import input_dir
from ledgerloom.plans import books, cars, cells, people, stores, text, weather

SF = "sf0.01"


def _bytes(s):
    return s.encode("utf-8")


def test_ordered_jobs_are_in_byte_order(spark):
    path = input_dir(SF)
    scan = [tuple(r) for r in cells.cells_scan(spark, path).collect()]
    keys = [(_bytes(a), _bytes(b), _bytes(c)) for a, b, c, *_ in scan]
    assert keys == sorted(keys) and len(keys) > 0
    lines = [(r["file_name"], r["line_no"]) for r in text.long_lines_in_order(spark, path).collect()]
    assert lines == sorted(lines, key=lambda t: (_bytes(t[0]), t[1]))
    cities = [r["city"] for r in people.people_per_city_sorted(spark, path).collect()]
    assert [_bytes(c) for c in cities] == sorted(_bytes(c) for c in cities)
    codes = [r["type_code"] for r in stores.type_code_counts_sorted(spark, path).collect()]
    assert [_bytes(c) for c in codes] == sorted(_bytes(c) for c in codes)
    first = [r["person_id"] for r in people.first_people(spark, path).collect()]
    assert first == sorted(first) and len(first) == 6


def test_distinct_estimates_within_bounds(spark):
    path = input_dir(SF)
    r = spark.read.parquet(f"{path}/ratings.parquet").withColumn("isbn", F.translate("isbn", '"', ""))
    exact = {row["isbn"]: row["d"] for row in r.groupBy("isbn").agg(F.countDistinct("user_id").alias("d")).collect()}
    est = books.approx_distinct_readers_per_book(spark, path).collect()
    assert len(est) == len(exact)
    good = 0
    for row in est:
        d = exact[row["isbn"]]
        assert row["approx_readers"] <= row["n_ratings"]
        if d <= 20:
            assert row["approx_readers"] == d
        good += abs(row["approx_readers"] - d) <= 0.05 * d
    assert good >= 0.95 * len(est)

    t = spark.read.parquet(f"{path}/store_txns.parquet").where("store_id IS NOT NULL")
    exact = {row["store_id"]: row["d"] for row in t.groupBy("store_id").agg(F.countDistinct("ref_id").alias("d")).collect()}
    est = stores.approx_distinct_refs_per_store(spark, path).collect()
    assert len(est) == len(exact)
    assert sum(abs(r["approx_refs"] - exact[r["store_id"]]) <= 0.05 * exact[r["store_id"]] for r in est) >= 0.95 * len(est)

    n_distinct = text.word_count(spark, path).count()
    row = text.approx_distinct_words(spark, path).first()
    assert abs(row["approx_distinct"] - n_distinct) <= 0.03 * n_distinct


def test_heavy_hitters_bounds(spark):
    path = input_dir(SF)
    r = spark.read.parquet(f"{path}/ratings.parquet").select(F.translate("isbn", '"', "").alias("isbn"))
    n = r.count()
    exact = {row["isbn"]: row["c"] for row in r.groupBy("isbn").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {row["isbn"]: row["approx_n"] for row in books.approx_heavy_books(spark, path).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
        if c <= 0.005 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n
    # A made-up text where one word is a third of all words.
    lines = [("f", i, "hot " * 5 + f"w{i} w{i % 7}") for i in range(300)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    from ledgerloom.operators.sketches import heavy_hitters
    from ledgerloom.functions.text import words

    w = df.select(F.explode(words("value")).alias("word"))
    hh = {r["word"]: r["n"] for r in heavy_hitters(w, "word", 0.001, "n").collect()}
    assert hh["hot"] == 1500 and all(hh[f"w{j}"] >= 42 for j in range(7))


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(rk - target) <= slack for rk in ranks)


def test_quantiles_within_rank_error(spark):
    path = input_dir(SF)
    c = cars.cars_with_origin(spark, path).where("mpg IS NOT NULL").select("origin", "mpg").collect()
    for row in cars.approx_mpg_quantiles(spark, path).collect():
        vals = [x["mpg"] for x in c if x["origin"] == row["origin"]]
        assert row["n_cars"] == len(vals)
        assert _rank_ok(vals, row["p50_mpg"], 0.5, 0.01 * len(vals))
        assert _rank_ok(vals, row["p90_mpg"], 0.9, 0.01 * len(vals))
    daily = weather.daily_readings(spark, path).where("t_max IS NOT NULL").select(
        "station", F.year("day").alias("y"), "t_max").collect()
    for row in weather.approx_station_percentiles(spark, path).collect():
        vals = [x["t_max"] for x in daily if x["station"] == row["station"] and x["y"] == row["year"]]
        assert row["n_days"] == len(vals)
        assert _rank_ok(vals, row["p95_t_max"], 0.95, math.ceil(0.01 * len(vals)))
