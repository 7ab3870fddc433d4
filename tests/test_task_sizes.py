"""More rows are dealt to more tasks, so that the memory of one task doesn't grow with them."""

from pyspark.sql import functions as F

from ledgerloom import session
from ledgerloom.streaming.sessions import commit_sessions


def _files(spark, path: str) -> int:
    return spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().count()


def test_days_and_sessions_of_many_readers(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    # Made-up ratings: 2,000 readers, each with one rating on two days.
    batch = spark.range(4_000).selectExpr(
        "id % 2000 AS user_id", "'1' AS isbn", "5 AS rating",
        "timestamp_ntz'2020-01-01 10:00:00' + make_dt_interval(cast(id div 2000 AS int) * 3) AS rated_at")
    commit_sessions(spark, batch, 0, scratch)
    assert _files(spark, f"{scratch}/days/v=0") > 30
    assert _files(spark, f"{scratch}/sessions/v=0") > 30
    assert spark.read.parquet(f"{scratch}/sessions/v=0").count() == 4_000
