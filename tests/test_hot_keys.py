"""A key that holds most rows is split over several tasks when it is joined."""

import pytest

from ledgerloom.plans import books, stores
from ledgerloom.session import stage

LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def low_thresholds(spark):
    for name, value in LOW_THRESHOLDS.items():
        spark.conf.set(name, value)
    yield
    for name in LOW_THRESHOLDS:
        spark.conf.unset(name)


def _splits(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_transactions_of_one_store(spark, scratch, low_thresholds):
    # Made-up transactions, two thirds of them in one store.
    (spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 3 = 0, cast(id % 50 as string), '100') AS store_id", "'2020-01-01' AS txn_date", "'1.50' AS amount",
        "'1' AS type_code", "cast(id AS string) AS ref_id").write.parquet(f"{scratch}/store_txns.parquet"))
    spark.range(101).selectExpr("cast(id AS string) AS store_id", "'n' AS store_name", "'t' AS store_type",
                                "'c' AS city").write.parquet(f"{scratch}/stores.parquet")
    joined = stores.store_txns_with_store(spark, scratch)
    assert _splits(joined) and joined.where("store_name = 'n'").count() == 20_000


def test_ratings_of_one_book(spark, scratch, low_thresholds):
    # Made-up ratings, two thirds of them of one book.
    ratings = stage(spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS user_id", "if(id % 3 = 0, cast(id % 50 as string), '100') AS isbn", "5 AS rating"), f"{scratch}/ratings")
    known = stage(spark.range(101).selectExpr("cast(id AS string) AS isbn"), f"{scratch}/known")
    assert _splits(books.tag_ratings(ratings, known))


def test_ratings_are_not_sorted_to_find_their_books(spark, scratch, low_thresholds):
    ratings = stage(spark.range(1_000).selectExpr("id AS user_id", "cast(id % 50 AS string) AS isbn", "5 AS rating"), f"{scratch}/ratings")
    known = stage(spark.range(40).selectExpr("cast(id AS string) AS isbn"), f"{scratch}/known")
    tagged = books.tag_ratings(ratings, known)
    assert tagged.where("reason IS NULL").count() == 800
    assert "Sort" not in tagged._jdf.queryExecution().executedPlan().toString()
