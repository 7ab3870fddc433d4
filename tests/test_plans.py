"""Physical plans: pushdown, pruning, join strategies and partial aggregation."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import input_dir
from ledgerloom.operators.joins import enrich
from ledgerloom.operators.ranking import best_per_group
from ledgerloom.plans import books, cars, people, stores, text
from ledgerloom.session import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_histogram_pushes_filters_and_prunes_columns(spark):
    path = input_dir("sf0.01")
    hist = books.rating_histogram(read_input(spark, path, "books"), read_input(spark, path, "ratings"))
    plan = _plan(hist)
    assert "EqualTo(year_text,2002)" in plan
    assert "IsNotNull(rating)" in plan
    assert "ReadSchema: struct<isbn:string,rating:int>" in plan
    assert "ReadSchema: struct<isbn:string,year_text:string>" in plan


def test_ratings_are_combined_before_the_shuffle(spark):
    path = input_dir("sf0.01")
    plan = _plan(books.latest_rating_per_reader_book(spark, path))
    exchange = plan.index("Exchange hashpartitioning")
    assert "Aggregate" in plan[exchange:]  # a partial aggregate sits below the exchange
    assert "Window" not in plan


def test_join_strategies(spark):
    path = input_dir("sf0.01")
    txns = read_input(spark, path, "store_txns")
    dim = stores.reduced_stores(read_input(spark, path, "stores")).select("store_id", "store_name")
    assert "SortMergeJoin" in _plan(enrich(txns, dim, "store_id", "merge"))
    assert "BroadcastHashJoin" in _plan(enrich(txns, dim, "store_id", "broadcast"))
    assert "BroadcastHashJoin" in _plan(stores.store_txns_type_decode(spark, path))


def test_winners_need_no_window(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = _plan(best_per_group(df, ["g"], [("v", "desc")], []))
    assert "Window" not in plan


def test_python_only_where_user_code_is_registered(spark):
    path = input_dir("sf0.01")
    for df in [cars.cars_horsepower_over_200(spark, path), people.score_parity_split(spark, path),
               text.top_words(spark, path), stores.store_daily_stats(spark, path)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = _plan(people.people_registered_function(spark, path))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_requested_keys_reach_the_scan(spark):
    from ledgerloom.plans import cells

    plan = _plan(cells.cells_lookup(spark, input_dir("sf0.01")))
    assert "In(row_key, [emp-0000000,emp-0000001,emp-0000002,emp-9999999])" in plan
