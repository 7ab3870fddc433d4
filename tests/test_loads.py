"""Loads that publish accepted rows, a quarantine and counts; change batches applied twice."""

from __future__ import annotations

from conftest import input_dir
from ledgerloom.plans import books, cells, stores
from ledgerloom.session import read_input


def test_ratings_load_accounts_for_every_row(spark):
    path = input_dir("odd")
    valid = books.ratings_clean_load(spark, path)
    report = spark.table("ledgerloom.ratings_load_report").first()
    quarantine = spark.table("ledgerloom.ratings_quarantine")
    assert report["n_read"] == read_input(spark, path, "ratings").count()
    assert report["n_valid"] == valid.count() == valid.distinct().count()
    assert report["n_valid"] + report["n_repeated"] + report["n_rejected"] == report["n_read"]
    assert quarantine.count() == report["n_rejected"]
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_rating", "rating_out_of_range", "unknown_isbn"} and reasons


def test_strict_transaction_load_accounts_for_every_row(spark):
    path = input_dir("odd")
    kept = stores.store_txns_strict_load(spark, path)
    report = spark.table("ledgerloom.store_txns_load_report").first()
    quarantine = spark.table("ledgerloom.store_txns_quarantine")
    assert report["n_read"] == read_input(spark, path, "store_txns").count()
    assert report["n_kept"] + report["n_repeated"] + report["n_rejected"] == report["n_read"]
    assert kept.count() == report["n_kept"] and quarantine.count() == report["n_rejected"]
    assert {r["reason"] for r in quarantine.select("reason").distinct().collect()} <= {"store_id", "txn_date", "amount"}


def test_applying_a_batch_twice_changes_nothing(spark, scratch):
    path = input_dir("odd")
    changes = read_input(spark, path, "cell_changes")
    first = cells.apply_change_batch(spark, changes, scratch, "ledgerloom.t_cells", "ledgerloom.t_rejects")
    once = sorted((tuple(r) for r in first.collect()), key=repr)
    rejects_once = spark.table("ledgerloom.t_rejects").count()
    second = cells.apply_change_batch(spark, changes, scratch, "ledgerloom.t_cells", "ledgerloom.t_rejects")
    assert sorted((tuple(r) for r in second.collect()), key=repr) == once
    assert spark.table("ledgerloom.t_rejects").count() == rejects_once > 0
