"""Text folders and catalog tables round-trip; models learn what they should."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import types as T

from conftest import input_dir
from ledgerloom.plans import cars, people, stores
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited, write_partitioned
from ledgerloom.sources.tables import load_external_table, load_table, overwrite_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def test_delimited_round_trip_keeps_values(spark, scratch):
    # Made-up values: padding, quotes, separators, empty, NULL, accents and a marker look-alike.
    values = [" lead", "trail ", "  both  ", 'quo"te', "tab\there", "semi;colon", "", None, "ß é ø", "\\N", "two\nlines", "cr\r\n", "\\n", "\\\n\\"]
    df = spark.createDataFrame(list(enumerate(values)), SCHEMA)
    write_delimited(df, scratch + "/tsv", sep="\t")
    back = read_delimited_folder(spark, scratch + "/tsv", SCHEMA, sep="\t")
    got = dict((r["id"], r["v"]) for r in back.collect())
    assert [got[i] for i in range(len(values))] == values


def test_partitioned_write_one_folder_per_value(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], SCHEMA)
    write_partitioned(df, scratch + "/p", ["v"])
    names = sorted(n for n in os.listdir(scratch.replace("file:", "") + "/p") if n.startswith("v="))
    assert names == ["v=a", "v=b"]


def test_tables_load_overwrite_and_external(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, " y")], SCHEMA)
    load_table(df, "ledgerloom.t_append", mode="overwrite")
    load_table(df, "ledgerloom.t_append")
    assert spark.table("ledgerloom.t_append").count() == 4
    overwrite_table(df, "ledgerloom.t_append")
    assert spark.table("ledgerloom.t_append").count() == 2
    location = scratch + "/ext"
    load_external_table(spark, df, "ledgerloom.t_ext", location, sep="\t", comment="made-up rows")
    assert sorted(tuple(r) for r in spark.table("ledgerloom.t_ext").collect()) == [(1, "x"), (2, " y")]
    spark.sql("DROP TABLE ledgerloom.t_ext")
    back = read_delimited_folder(spark, location, SCHEMA, sep="\t")
    assert back.count() == 2


def test_sales_report_replaces_previous_report(spark):
    path = input_dir("sf0.001")
    first = stores.store_sales_report(spark, path).count()
    second = stores.store_sales_report(spark, path).count()
    assert first == second > 0


def test_people_store_round_trip_is_exact(spark):
    path = input_dir("odd")
    back = people.people_project_store(spark, path)
    raw = spark.read.parquet(f"{path}/people.parquet").select("person_id", "name", "city")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_registered_function_upper_cases_fully(spark):
    path = input_dir("odd")
    got = people.people_registered_function(spark, path).collect()
    raw = {r["person_id"]: r["name"] for r in spark.read.parquet(f"{path}/people.parquet").collect()}
    for r in got:
        name = raw[r["person_id"]]
        assert r["name_upper"] == (None if name is None else name.upper())
    assert spark.sql("SELECT to_upper('straße') AS u").first()["u"] == "STRASSE"


def test_least_squares_matches_numpy(spark):
    path = input_dir("sf0.01")
    coefs = {r["term"]: r["coefficient"] for r in cars.car_mpg_regression(spark, path).collect()}
    feats = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model"]
    rows = cars.model_rows(spark, path).select("mpg", *feats).collect()
    X = np.array([[1.0] + [float(r[f]) for f in feats] for r in rows])
    y = np.array([r["mpg"] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose([coefs["intercept"]] + [coefs[f] for f in feats], beta, rtol=1e-6, atol=1e-8)
    resid = y - X @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(coefs["r2"] - r2) < 1e-9


def test_clusters_and_classifier_cover_all_cars(spark):
    path = input_dir("sf0.01")
    n = cars.model_rows(spark, path).count()
    clusters = cars.car_clusters(spark, path)
    assert clusters.count() == n
    assert clusters.select("cluster").distinct().count() == 4
    conf = cars.car_origin_classifier(spark, path).collect()
    assert 0.0 <= conf[0]["accuracy"] <= 1.0
    assert {r["actual"] for r in conf} <= {"US", "Europe", "Japan"}


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    # Made-up files: one long enough to be read in several splits, one with blank lines.
    base = scratch.replace("file:", "")
    os.makedirs(base + "/txt", exist_ok=True)
    big = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    with open(base + "/txt/big.txt", "w") as fh:
        fh.write("\n".join(big) + "\n")
    with open(base + "/txt/small.txt", "w") as fh:
        fh.write("a\n\n c\n")
    from ledgerloom.sources.files import read_lines

    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_lines(spark, base + "/txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got_big = sorted((r["line_no"], r["value"]) for r in rows if r["file_name"].endswith("big.txt"))
    assert got_big == [(i + 1, v) for i, v in enumerate(big)]
    got_small = sorted((r["line_no"], r["value"]) for r in rows if r["file_name"].endswith("small.txt"))
    assert got_small == [(1, "a"), (2, ""), (3, " c")]


def test_command_line_runs_a_job(spark, scratch):
    from ledgerloom.__main__ import find_job, main

    assert find_job("word_count").__name__ == "word_count"
    out = scratch + "/cli"
    assert main(["line_count", input_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["n_lines"] == spark.read.parquet(
        input_dir("sf0.001") + "/text_lines.parquet").count()


def test_clusters_are_a_k_means_fixed_point(spark):
    path = input_dir("sf0.01")
    feats = ["displacement", "weight", "horsepower", "mpg"]
    rows = cars.car_clusters(spark, path).select(*feats, "cluster").collect()
    X = np.array([[r[f] for f in feats] for r in rows], dtype=float)
    labels = np.array([r["cluster"] for r in rows])
    Z = (X - X.mean(axis=0)) / X.std(axis=0, ddof=1)
    centres = np.array([Z[labels == c].mean(axis=0) for c in range(4)])
    nearest = np.argmin(((Z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.98


def test_classifier_accuracy_matches_its_confusion_counts(spark):
    rows = cars.car_origin_classifier(spark, input_dir("sf0.01")).collect()
    total = sum(r["n_cars"] for r in rows)
    right = sum(r["n_cars"] for r in rows if r["actual"] == r["predicted"])
    assert total > 0 and abs(rows[0]["accuracy"] - right / total) < 1e-12
