"""Store master, type lookup and transaction jobs.

Inputs: ``stores`` (store master, ids as numeric text, some ids twice),
``store_types`` (a small code lookup that does not grow) and ``store_txns``
(transactions as delimited text fields: dates and amounts still text, store
``100`` holding about a tenth of the rows).

Typing follows a declared warehouse table: a field that does not parse becomes
NULL and the row stays (``typed_txns``).  The store master is reduced to one
row per id before any join, so joins never multiply transactions.  Joins to the
store master are left to adaptive execution: the reduced master is broadcast
when its measured size is under the broadcast threshold, otherwise the join
sort-merges and the hot store's partition is split by the skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.functions.numbers import parse_money
from ledgerloom.operators.joins import decode, dimension_totals, enrich, inner_join
from ledgerloom.operators.rows import filter_threshold
from ledgerloom.operators.quarantine import first_failure, publish_split
from ledgerloom.operators.ranking import best_per_group
from ledgerloom.operators.sketches import approx_distinct_per_key
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.schemas import STORE_TXNS
from ledgerloom.sources.tables import (
    create_external_table,
    ensure_table_database,
    load_table,
    quote_name,
)

MONEY = T.DecimalType(18, 2)
TXN_COLUMNS = ["store_id", "txn_date", "amount", "type_code", "ref_id"]


def _txns(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "store_txns")


def _stores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "stores")


def typed_txns(txns: DataFrame) -> DataFrame:
    """Transactions typed on read: strict ``yyyy-MM-dd`` dates and two-place money.

    ``amount_whole`` is the amount truncated toward zero, as an INT column
    would read '36748.74' (36748).
    """
    amount = parse_money("amount")
    return txns.select(
        "store_id",
        parse_iso_date("txn_date").alias("txn_date"),
        amount.alias("amount"),
        amount.try_cast("int").alias("amount_whole"),
        "type_code",
        "ref_id",
    )


def reduced_stores(stores: DataFrame) -> DataFrame:
    """One row per store id: the row with the smallest store name (then type, city)."""
    return best_per_group(
        stores, ["store_id"], [("store_name", "asc"), ("store_type", "asc"), ("city", "asc")], []
    )


_TYPED_SQL = r"""
WITH typed AS (
  SELECT store_id,
         CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS txn_date,
         CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount,
         type_code, ref_id,
         txn_date AS raw_date, amount AS raw_amount
  FROM store_txns
), reduced AS (
  SELECT store_id, store_name, store_type FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_name, store_type, city) AS rn
    FROM stores) WHERE rn = 1
)"""


# --------------------------------------------------------------------------- loads


def store_txns_lenient_load(
    spark: SparkSession, input_dir: str, raw_table: str = "ledgerloom.store_txns_raw",
    view: str = "store_txns_typed",
) -> DataFrame:
    """Declare the transaction table, load the text unchanged, and type it on read.

    The raw table is declared with the file's own (text) schema and loaded as
    is; ``view`` is the typed reading of it, evaluated whenever it is read.
    """
    ensure_table_database(spark, raw_table)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(raw_table)}")
    cols = ", ".join(f"`{f.name}` STRING" for f in STORE_TXNS.fields)
    spark.sql(f"CREATE TABLE {quote_name(raw_table)} ({cols}) USING parquet")
    _txns(spark, input_dir).write.insertInto(raw_table)
    typed_txns(spark.table(raw_table)).createOrReplaceTempView(view)
    return spark.table(view)


STORE_TXNS_LENIENT_LOAD_SQL = _TYPED_SQL + """
SELECT store_id, txn_date, amount, CAST(trunc(amount) AS INTEGER) AS amount_whole, type_code, ref_id
FROM typed
"""


def store_txns_strict_load(
    spark: SparkSession, input_dir: str, table: str = "ledgerloom.store_txns_clean",
    quarantine_table: str = "ledgerloom.store_txns_quarantine",
    report_table: str = "ledgerloom.store_txns_load_report",
) -> DataFrame:
    """Keep transactions whose store id, date and amount all parse; quarantine the rest.

    The rejected rows keep their raw text and the name of the first failing
    field.  Kept rows are published once each; a one-row ``report_table``
    holds the read, kept, repeated and rejected counts.
    """
    out = fresh_dir(spark, "store_txns_strict_load")
    raw = _txns(spark, input_dir)
    tagged = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in TXN_COLUMNS],
        parse_iso_date("txn_date").alias("txn_date"),
        parse_money("amount").alias("amount"),
    )
    reason = first_failure([
        ("store_id", F.col("raw_store_id").rlike(r"\A[0-9]+\z")),
        ("txn_date", F.col("txn_date").isNotNull()),
        ("amount", F.col("amount").isNotNull()),
    ])
    tagged = tagged.withColumn("reason", reason)
    kept, rejected, counts = publish_split(spark, tagged, "reason", f"{out}/staged")
    clean = kept.select(
        F.col("raw_store_id").alias("store_id"), "txn_date", "amount",
        F.col("raw_type_code").alias("type_code"), F.col("raw_ref_id").alias("ref_id"),
    ).dropDuplicates()
    written = Observation("txns_written")
    load_table(clean.observe(written, F.count(F.lit(1)).alias("n")), table, mode="overwrite")
    load_table(
        rejected.select(*[F.col(f"raw_{c}").alias(c) for c in TXN_COLUMNS], "reason"),
        quarantine_table, mode="overwrite",
    )
    published = spark.table(table)
    n_kept = written.get["n"]
    report = spark.createDataFrame(
        [(counts["read"], n_kept, counts["accepted"] - n_kept, counts["rejected"])],
        "n_read long, n_kept long, n_repeated long, n_rejected long",
    )
    load_table(report, report_table, mode="overwrite")
    return published


STORE_TXNS_STRICT_LOAD_SQL = _TYPED_SQL + """
SELECT DISTINCT store_id, txn_date, amount, type_code, ref_id FROM typed
WHERE regexp_full_match(store_id, '[0-9]+') AND txn_date IS NOT NULL AND amount IS NOT NULL
"""


# --------------------------------------------------------------------------- joins


def store_txns_with_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every transaction once, with its store's name and type (NULL when unknown).

    The reduced stores are written first: joined to a plain table, a store that
    holds many of the transactions is split over several tasks.
    """
    stores = stage(reduced_stores(_stores(spark, input_dir)).select("store_id", "store_name", "store_type"),
                   fresh_dir(spark, "store_txns_with_store"))
    return enrich(_txns(spark, input_dir), stores, "store_id").select(*TXN_COLUMNS, "store_name", "store_type")


STORE_TXNS_WITH_STORE_SQL = _TYPED_SQL + """
SELECT t.store_id, t.txn_date, t.amount, t.type_code, t.ref_id, r.store_name, r.store_type
FROM store_txns t LEFT JOIN reduced r ON t.store_id = r.store_id
"""


def store_txns_type_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every transaction once, with its type code's description from the lookup.

    The lookup is reduced to its smallest description per code, then joined by
    a size-checked broadcast (it is a handful of rows).
    """
    lookup = read_input(spark, input_dir, "store_types").groupBy("type_code").agg(
        F.min("description").alias("description")
    )
    return decode(_txns(spark, input_dir), "type_code", lookup, "type_code", "description").select(
        *TXN_COLUMNS, "description"
    )


STORE_TXNS_TYPE_DECODE_SQL = """
SELECT t.store_id, t.txn_date, t.amount, t.type_code, t.ref_id, l.description
FROM store_txns t LEFT JOIN (
  SELECT type_code, min(description) AS description FROM store_types GROUP BY type_code
) l ON t.type_code = l.type_code
"""


def store_sales_report(
    spark: SparkSession, input_dir: str, stores_table: str = "ledgerloom.store_master",
    txns_table: str = "ledgerloom.store_txns_external", report_table: str = "ledgerloom.store_sales_report",
) -> DataFrame:
    """Publish sales joined to their stores as a report table, replacing the last report.

    The store master goes into a managed table; the transactions into an
    external tab-separated table at a folder of their own (dropping that table
    keeps its files).  The report is the inner join of the reduced master with
    the typed transactions, written with ``INSERT OVERWRITE``.
    """
    out = fresh_dir(spark, "store_sales_report")
    load_table(_stores(spark, input_dir), stores_table, mode="overwrite")
    create_external_table(
        spark, txns_table, STORE_TXNS, f"{out}/store_txns", sep="\t",
        comment="Store transactions as delivered, tab-separated text",
    )
    _txns(spark, input_dir).write.insertInto(txns_table)
    ensure_table_database(spark, report_table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(report_table)} (store_id STRING, store_name STRING, "
        "store_type STRING, txn_date DATE, amount DECIMAL(18,2)) USING parquet"
    )
    stores = stage(reduced_stores(spark.table(stores_table)).select("store_id", "store_name", "store_type"),
                   f"{out}/reduced_stores")
    typed = typed_txns(spark.table(txns_table))
    report = inner_join(typed, stores, "store_id", ["store_id", "store_name", "store_type", "txn_date", "amount"])
    report.write.insertInto(report_table, overwrite=True)
    return spark.table(report_table)


STORE_SALES_REPORT_SQL = _TYPED_SQL + """
SELECT t.store_id, r.store_name, r.store_type, t.txn_date, t.amount
FROM typed t JOIN reduced r ON t.store_id = r.store_id
"""


# --------------------------------------------------------------------------- totals


def store_totals_frame(stores: DataFrame, txns: DataFrame) -> DataFrame:
    typed = typed_txns(txns).where(F.col("store_id").isNotNull())
    dim = reduced_stores(stores).select("store_id", "store_name", "store_type")
    totals = dimension_totals(dim, typed, "store_id", "amount", total="total_amount", count="n_txns")
    return totals.select(
        "store_id", "store_name", "store_type", "n_txns",
        F.col("total_amount").cast(MONEY).alias("total_amount"),
    )


def store_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per store id of either table: attributes, transaction rows and total amount (0.00 if none)."""
    return store_totals_frame(_stores(spark, input_dir), _txns(spark, input_dir))


STORE_TOTALS_SQL = _TYPED_SQL + """
, sums AS (
  SELECT store_id, count(*) AS n_txns, sum(amount) AS total FROM typed
  WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT coalesce(r.store_id, s.store_id) AS store_id, r.store_name, r.store_type,
       coalesce(s.n_txns, 0) AS n_txns, CAST(coalesce(s.total, 0) AS DECIMAL(18,2)) AS total_amount
FROM reduced r FULL OUTER JOIN sums s ON r.store_id = s.store_id
"""


def store_daily_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per store and day: transactions and the sum, max and min amount."""
    typed = typed_txns(_txns(spark, input_dir)).where(
        F.col("store_id").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
    )
    return typed.groupBy("store_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


STORE_DAILY_STATS_SQL = _TYPED_SQL + """
SELECT store_id, txn_date, count(*) AS n_txns, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       max(amount) AS max_amount, min(amount) AS min_amount
FROM typed WHERE store_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""


def top_store_per_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per store type (NULL its own group), the known store with the largest total."""
    totals = store_totals_frame(_stores(spark, input_dir), _txns(spark, input_dir))
    known = totals.where(F.col("store_name").isNotNull())
    best = best_per_group(
        known, ["store_type"], [("total_amount", "desc"), ("store_id", "asc")], ["store_name"]
    )
    return best.select("store_type", "store_id", "store_name", "total_amount")


TOP_STORE_PER_TYPE_SQL = _TYPED_SQL + """
, sums AS (
  SELECT store_id, sum(amount) AS total FROM typed WHERE store_id IS NOT NULL GROUP BY store_id
), totals AS (
  SELECT r.store_type, r.store_id, r.store_name, CAST(coalesce(s.total, 0) AS DECIMAL(18,2)) AS total_amount
  FROM reduced r LEFT JOIN sums s ON r.store_id = s.store_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_type ORDER BY total_amount DESC, store_id ASC) AS rn
  FROM totals
)
SELECT store_type, store_id, store_name, total_amount FROM ranked WHERE rn = 1
"""


def busiest_sales_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """The date with the most transactions (valid dates only); ties to the earliest."""
    typed = typed_txns(_txns(spark, input_dir)).where(F.col("txn_date").isNotNull())
    counts = typed.groupBy("txn_date").agg(F.count(F.lit(1)).alias("n_txns"))
    return counts.orderBy(F.col("n_txns").desc(), F.col("txn_date").asc()).limit(1)


BUSIEST_SALES_DAY_SQL = _TYPED_SQL + """
SELECT txn_date, count(*) AS n_txns FROM typed WHERE txn_date IS NOT NULL
GROUP BY 1 ORDER BY n_txns DESC, txn_date ASC LIMIT 1
"""


def small_txns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole transaction rows (text unchanged) whose typed amount is at most 20.00."""
    raw = _txns(spark, input_dir)
    return filter_threshold(raw, parse_money("amount"), "<=", F.lit(20).cast(MONEY)).select(*TXN_COLUMNS)


SMALL_TXNS_SQL = _TYPED_SQL + """
SELECT store_id, raw_date AS txn_date, raw_amount AS amount, type_code, ref_id
FROM typed WHERE amount <= 20.00
"""


def type_code_counts_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transactions per type code text, in byte order of the code."""
    counts = _txns(spark, input_dir).groupBy("type_code").agg(F.count(F.lit(1)).alias("n_txns"))
    return counts.orderBy(F.col("type_code").asc())


TYPE_CODE_COUNTS_SORTED_SQL = """
SELECT type_code, count(*) AS n_txns FROM store_txns GROUP BY 1 ORDER BY type_code
"""


def approx_distinct_refs_per_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per store id: exact transaction rows and an HLL estimate of distinct reference ids."""
    txns = _txns(spark, input_dir).where(F.col("store_id").isNotNull())
    return approx_distinct_per_key(txns, ["store_id"], "ref_id", "approx_refs", "n_txns")


# --------------------------------------------------------------------------- months and subtotals


def store_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue and refunds per store and month, and the change in revenue from the month before.

    The window that looks back runs over one row per store and month.
    """
    txns = typed_txns(_txns(spark, input_dir)).dropna(subset=["store_id", "txn_date", "amount"])
    amount, zero = F.col("amount"), F.lit(0).cast(MONEY)
    months = txns.groupBy("store_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast(MONEY).alias("revenue"),
        F.coalesce(-F.sum(F.when(amount < 0, amount)), zero).cast(MONEY).alias("refunds"))
    before = Window.partitionBy("store_id").orderBy("month")
    follows = F.add_months(F.lag("month").over(before), 1) == F.col("month")
    return months.withColumn("revenue_change", F.when(follows, F.col("revenue") - F.lag("revenue").over(before)).cast(MONEY))


STORE_MONTHLY_REVENUE_SQL = _TYPED_SQL + """
, months AS (
  SELECT store_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS refunds
  FROM typed WHERE store_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT m.store_id, m.month, m.revenue, m.refunds, CAST(m.revenue - b.revenue AS DECIMAL(18,2)) AS revenue_change
FROM months m LEFT JOIN months b ON m.store_id = b.store_id AND b.month = m.month - INTERVAL 1 MONTH
"""

SUBTOTAL_COLUMNS = ("store_type", "city", "year")


def store_sales_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales by store type, city and year, with every subtotal and the grand total in one table.

    Transactions shrink to one row per store and year before they meet the stores; the eight
    levels are made from those rows.
    """
    order = [x for c in ("store_name", "store_type", "city") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    master = stage(_stores(spark, input_dir).groupBy("store_id").agg(F.min(F.struct(*order)).alias("s"))
                   .select("store_id", "s.store_type", "s.city"), f"{fresh_dir(spark, 'store_sales_subtotals')}/stores")
    sales = (typed_txns(_txns(spark, input_dir)).dropna(subset=["txn_date", "amount"])
             .groupBy("store_id", F.year("txn_date").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    totals = sales.join(master, "store_id").cube(*SUBTOTAL_COLUMNS).agg(
        *(F.grouping(c).alias(f"all_{c}") for c in SUBTOTAL_COLUMNS), F.sum("n").alias("n_txns"),
        F.countDistinct("store_id").alias("n_stores"), F.sum("total").cast(MONEY).alias("total_amount"))
    named = F.array_join(F.array_compact(F.array(*(F.when(F.col(f"all_{c}") == 0, c) for c in SUBTOTAL_COLUMNS))), ",")
    # A grand total of nothing is no row.
    return totals.where("n_txns > 0").select(F.when(named == "", "all").otherwise(named).alias("level"), *SUBTOTAL_COLUMNS,
                                             "n_txns", "n_stores", "total_amount")


STORE_SALES_SUBTOTALS_SQL = _TYPED_SQL + """
, master AS (
  SELECT store_id, store_type, city FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_name NULLS LAST, store_type NULLS LAST, city NULLS LAST) AS rn
    FROM stores) WHERE rn = 1
), sales AS (
  SELECT m.store_type, m.city, CAST(year(t.txn_date) AS INTEGER) AS year, t.store_id, t.amount
  FROM typed t JOIN master m ON t.store_id = m.store_id WHERE t.txn_date IS NOT NULL AND t.amount IS NOT NULL
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(store_type) = 0 THEN 'store_type' END,
                                 CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(year) = 0 THEN 'year' END), ''), 'all') AS level,
       store_type, city, year, count(*) AS n_txns, count(DISTINCT store_id) AS n_stores, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM sales GROUP BY CUBE (store_type, city, year) HAVING count(*) > 0
"""
