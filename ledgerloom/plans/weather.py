"""Fixed-width station report jobs.

Input: ``weather_lines`` (``file_name, line_no, value``), one line per station
day.  1-based character positions: station 1-5, date ``yyyyMMdd`` 7-14, daily
maximum 40-45, daily minimum 48-53 (degrees Celsius, right-aligned).  9999.0
and -9999.0 mark a missing reading; days are sometimes sent twice, the later
line being the resend.

All jobs start from ``daily_readings``: lines are cut and typed in the scan
stage, and the one-line-per-day rule is an aggregate (the smallest line number
per station and day taken as a struct), so resends are resolved with a
map-side combine rather than a sort of each station's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import parse_compact_date
from ledgerloom.functions.numbers import DECIMAL_TEXT, parse_decimal
from ledgerloom.operators.quarantine import first_failure, publish_split
from ledgerloom.operators.rows import classify_extremes
from ledgerloom.operators.sketches import group_quantiles
from ledgerloom.operators.timeline import nearest
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.files import fixed_width_fields
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited
from ledgerloom.sources.tables import load_table

# Character layout of a station report line: (field, first 1-based character, width).
LAYOUT = (("station", 1, 5), ("day_text", 7, 8), ("t_max_text", 40, 6), ("t_min_text", 48, 6))
MIN_LINE_LENGTH = 53
# Readings that mean "not measured".
MISSING_MARKERS = (9999.0, -9999.0)
HOT_ABOVE = 42.0
COLD_BELOW = 8.0

DAILY_COLUMNS = ["station", "day", "t_max", "t_min", "file_name", "line_no", "n_resends"]

HOT_COLD_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("label", T.StringType()),
    T.StructField("reading", T.DoubleType()),
])


def _reading(text_col: str):
    value = parse_decimal(text_col)
    return F.when(~value.isin(list(MISSING_MARKERS)), value)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Cut every line at the fixed positions; ``reason`` is NULL for usable lines."""
    cut = lines.select("file_name", "line_no", "value", *fixed_width_fields("value", LAYOUT))
    day = parse_compact_date("day_text")
    reason = first_failure([
        ("short_line", F.length("value") >= MIN_LINE_LENGTH),
        ("bad_max", F.trim("t_max_text").rlike(DECIMAL_TEXT)),
        ("bad_min", F.trim("t_min_text").rlike(DECIMAL_TEXT)),
        ("bad_day", day.isNotNull()),
    ])
    return cut.select(
        "file_name", "line_no", "value", "station", day.alias("day"),
        _reading("t_max_text").alias("t_max"), _reading("t_min_text").alias("t_min"),
        reason.alias("reason"),
    )


def one_line_per_day(used: DataFrame) -> DataFrame:
    """Keep the smallest line number per (station, day); count the other lines as resends."""
    agg = used.groupBy("station", "day").agg(
        F.min(F.struct("line_no", "file_name", "t_max", "t_min")).alias("_k"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "station", "day", "_k.t_max", "_k.t_min", "_k.file_name", "_k.line_no",
        (F.col("_n") - 1).alias("n_resends"),
    )


def daily_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per station day from the usable lines."""
    tagged = tag_lines(read_input(spark, input_dir, "weather_lines"))
    return one_line_per_day(tagged.where(F.col("reason").isNull()))


def weather_clean_load(
    spark: SparkSession, input_dir: str, table: str = "ledgerloom.weather_daily",
    quarantine_table: str = "ledgerloom.weather_quarantine",
) -> DataFrame:
    """Publish the daily readings table and a quarantine of unusable lines.

    Lines are tagged once and staged split by outcome; the daily table is
    built from the staged usable lines.
    """
    out = fresh_dir(spark, "weather_clean_load")
    tagged = tag_lines(read_input(spark, input_dir, "weather_lines"))
    used, rejected, _ = publish_split(spark, tagged, "reason", f"{out}/staged")
    load_table(one_line_per_day(used).select(*DAILY_COLUMNS), table, mode="overwrite")
    load_table(rejected.select("file_name", "line_no", "value", "reason"), quarantine_table, mode="overwrite")
    return spark.table(table)


_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

_DAILY_SQL = rf"""
WITH cut AS (
  SELECT file_name, line_no, substr(value, 1, 5) AS station, substr(value, 7, 8) AS day_text,
         trim(substr(value, 40, 6), ' ') AS tx, trim(substr(value, 48, 6), ' ') AS tn
  FROM weather_lines WHERE length(value) >= 53
), used AS (
  SELECT file_name, line_no, station, CAST(try_strptime(day_text, '%Y%m%d') AS DATE) AS day,
         TRY_CAST(tx AS DOUBLE) AS x, TRY_CAST(tn AS DOUBLE) AS n
  FROM cut
  WHERE regexp_full_match(tx, {_DEC}) AND regexp_full_match(tn, {_DEC})
    AND regexp_full_match(day_text, '[0-9]{{8}}') AND try_strptime(day_text, '%Y%m%d') IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY line_no, file_name) AS rn,
         count(*) OVER (PARTITION BY station, day) AS c
  FROM used
), daily AS (
  SELECT station, day,
         CASE WHEN x IN (9999.0, -9999.0) THEN NULL ELSE x END AS t_max,
         CASE WHEN n IN (9999.0, -9999.0) THEN NULL ELSE n END AS t_min,
         file_name, line_no, c - 1 AS n_resends
  FROM ranked WHERE rn = 1
)"""

WEATHER_CLEAN_LOAD_SQL = _DAILY_SQL + "\nSELECT * FROM daily"


def hot_cold_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every station day labelled hot (max above 42), cold (min below 8) or neither.

    The labelled days are published as a tab-separated folder and read back.
    """
    daily = daily_readings(spark, input_dir)
    labelled = classify_extremes(daily, "t_max", "t_min", HOT_ABOVE, COLD_BELOW).select(
        "station", "day", "label", "reading"
    )
    out = fresh_dir(spark, "hot_cold_days")
    write_delimited(labelled, out, sep="\t")
    return read_delimited_folder(spark, out, HOT_COLD_SCHEMA, sep="\t")


HOT_COLD_DAYS_SQL = _DAILY_SQL + """
SELECT station, day,
       CASE WHEN t_max > 42.0 THEN 'hot' WHEN t_min < 8.0 THEN 'cold' END AS label,
       CASE WHEN t_max > 42.0 THEN t_max WHEN t_min < 8.0 THEN t_min END AS reading
FROM daily
"""


def station_monthly_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station and month: days, days with a maximum, and extremes and sum of readings."""
    daily = daily_readings(spark, input_dir)
    return daily.groupBy("station", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("t_max").alias("n_max_days"),
        F.max("t_max").alias("max_t_max"),
        F.min("t_max").alias("min_t_max"),
        F.sum("t_max").alias("sum_t_max"),
        F.max("t_min").alias("max_t_min"),
        F.min("t_min").alias("min_t_min"),
    )


STATION_MONTHLY_EXTREMES_SQL = _DAILY_SQL + """
SELECT station, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days,
       count(t_max) AS n_max_days, max(t_max) AS max_t_max, min(t_max) AS min_t_max,
       sum(t_max) AS sum_t_max, max(t_min) AS max_t_min, min(t_min) AS min_t_min
FROM daily GROUP BY 1, 2
"""


def hot_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maximal runs of hot days on consecutive calendar days, per station.

    Gaps and islands: within a station, a hot day minus its rank among the
    station's hot days is constant along a run.  The window holds one row per
    hot day of one station, bounded by the calendar, not by the data volume.
    """
    daily = daily_readings(spark, input_dir)
    hot = classify_extremes(daily, "t_max", "t_min", HOT_ABOVE, COLD_BELOW).where(F.col("label") == "hot")
    rank = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    islands = hot.select("station", "day", "t_max", F.date_sub("day", rank).alias("_run"))
    return islands.groupBy("station", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("t_max").alias("peak"),
    ).drop("_run")


HOT_SPELLS_SQL = _DAILY_SQL + """
, hot AS (
  SELECT station, day, t_max,
         day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run
  FROM daily WHERE t_max > 42.0
)
SELECT station, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
       max(t_max) AS peak
FROM hot GROUP BY station, run
"""


def approx_station_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station and year: days with a maximum and the approximate 95th percentile of maxima."""
    daily = daily_readings(spark, input_dir).where(F.col("t_max").isNotNull())
    daily = daily.withColumn("year", F.year("day"))
    return group_quantiles(daily, ["station", "year"], "t_max", [0.95], ["p95_t_max"], count_col="n_days")


def station_year_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per station and year: days reported, calendar days, missing readings and resends.

    Shows where a station's record has gaps: ``n_days`` against the days of
    the year, days whose maximum or minimum is missing, and resent lines.
    """
    daily = daily_readings(spark, input_dir)
    year = F.year("day")
    days_in_year = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
    return daily.groupBy("station", year.alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.first(days_in_year).alias("calendar_days"),
        F.count_if(F.col("t_max").isNull()).alias("n_missing_max"),
        F.count_if(F.col("t_min").isNull()).alias("n_missing_min"),
        F.sum("n_resends").alias("n_resends"),
    )


STATION_YEAR_COVERAGE_SQL = _DAILY_SQL + """
SELECT station, CAST(year(day) AS INTEGER) AS year, count(*) AS n_days,
       CAST(date_diff('day', make_date(CAST(year(day) AS INTEGER), 1, 1),
                      make_date(CAST(year(day) AS INTEGER) + 1, 1, 1)) AS INTEGER) AS calendar_days,
       count(*) FILTER (WHERE t_max IS NULL) AS n_missing_max,
       count(*) FILTER (WHERE t_min IS NULL) AS n_missing_min,
       sum(n_resends) AS n_resends
FROM daily GROUP BY 1, 2, 4
"""


# Readings are looked up within stretches of ten years of days.
SERIES_SPAN = 3_660
LONGEST_GAP = 2


def station_days_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per station and calendar day; gaps of up to two days are estimated on a straight line."""
    daily = stage(daily_readings(spark, input_dir), f"{fresh_dir(spark, 'station_days_filled')}/daily")
    days = daily.groupBy("station").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "station", F.explode(F.sequence("first", "last")).alias("day"))
    series = days.join(daily, ["station", "day"], "left").withColumn("at", F.unix_date("day").cast("long"))
    readings = {c: F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("v"))) for c in ("t_max", "t_min")}
    series = nearest(series, ["station"], "at", {f"{c}_before": r for c, r in readings.items()}, SERIES_SPAN)
    series = nearest(series, ["station"], "at", {f"{c}_after": r for c, r in readings.items()}, SERIES_SPAN, ahead=True)

    def filled(c: str):
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        days_between = after["at"] - before["at"]
        line = before["v"] + (after["v"] - before["v"]) * (F.col("at") - before["at"]) / days_between
        return F.coalesce(F.col(c), F.when(days_between <= LONGEST_GAP + 1, F.round(line, 4)))

    return series.select("station", "day", *(filled(c).alias(c) for c in readings),
                         *((F.col(c).isNull() & filled(c).isNotNull()).alias(f"{c}_estimated") for c in readings))


def _filled_sql(c: str) -> str:
    return f"""
  SELECT d.station, d.day, coalesce(d.{c}, CASE WHEN a.day - b.day <= 3 THEN round(b.{c} + (a.{c} - b.{c}) * (d.day - b.day) / (a.day - b.day), 4) END) AS v,
         d.{c} IS NULL AND coalesce(a.day - b.day <= 3, FALSE) AS estimated
  FROM days d ASOF LEFT JOIN (SELECT * FROM daily WHERE {c} IS NOT NULL) b ON d.station = b.station AND d.day >= b.day
  ASOF LEFT JOIN (SELECT * FROM daily WHERE {c} IS NOT NULL) a ON d.station = a.station AND d.day <= a.day"""


STATION_DAYS_FILLED_SQL = _DAILY_SQL + f"""
, calendar AS (
  SELECT station, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily GROUP BY station
), days AS (SELECT c.station, c.day, t_max, t_min FROM calendar c LEFT JOIN daily USING (station, day)
), high AS ({_filled_sql("t_max")}), low AS ({_filled_sql("t_min")})
SELECT station, day, high.v AS t_max, low.v AS t_min, high.estimated AS t_max_estimated, low.estimated AS t_min_estimated
FROM high JOIN low USING (station, day)
"""


def hot_spell_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many other stations' hot spells overlap each hot spell, and on how many days.

    Spells are never paired.  What overlaps the days a to b is what is hot on day a, and what
    begins after a up to b; a station counts once, by its first spell that isn't over before a.
    Both come from tables with a row per day, so a heat wave at every station costs no more.
    """
    out = fresh_dir(spark, "hot_spell_spread")
    spells = stage(hot_spells(spark, input_dir).select("station", "first_day", "last_day"), f"{out}/spells")
    before = F.lag("last_day").over(Window.partitionBy("station").orderBy("first_day"))
    day = F.explode(F.sequence("first_day", "last_day")).alias("day")
    hot = spells.select(day).groupBy("day").agg(F.count(F.lit(1)).alias("n_hot"))
    begun = (spells.select(F.col("first_day").alias("day"), before.alias("before")).groupBy("day", "before").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("day").agg(F.collect_list(F.struct("before", "n")).alias("begun")))
    by_day = stage(hot.join(begun, "day", "left"), f"{out}/days")
    later = F.when(F.col("day") > F.col("first_day"), F.col("begun"))
    total = lambda rows: F.coalesce(F.aggregate(rows, F.lit(0).cast("long"), lambda x, r: x + r["n"]), F.lit(0).cast("long"))
    new = F.filter(later, lambda r: r["before"].isNull() | (r["before"] < F.col("first_day")))
    first = F.when(F.col("day") == F.col("first_day"), F.col("n_hot") - 1).otherwise(F.lit(0))
    spread = (spells.select("first_day", "last_day").distinct().select("first_day", "last_day", day).join(by_day, "day")
              .groupBy("first_day", "last_day").agg(F.sum(first + total(later)).alias("n_spells"), F.sum(first + total(new)).alias("n_stations"),
                                                    F.sum(F.col("n_hot") - 1).alias("n_shared_days")))
    return spells.join(spread, ["first_day", "last_day"]).select("station", "first_day", "last_day", "n_spells", "n_stations", "n_shared_days")


HOT_SPELL_SPREAD_SQL = f"""
WITH spells AS ({HOT_SPELLS_SQL})
SELECT a.station, a.first_day, a.last_day, count(b.station) AS n_spells, count(DISTINCT b.station) AS n_stations,
       CAST(coalesce(sum(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1)
                     FILTER (WHERE b.station IS NOT NULL), 0) AS BIGINT) AS n_shared_days
FROM spells a LEFT JOIN spells b ON a.station <> b.station AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY a.station, a.first_day, a.last_day
"""
