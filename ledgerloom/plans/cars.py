"""Car test export jobs.

Input: ``car_lines`` (``file_name, line_no, value``), one row per raw line of
semicolon-separated exports: car name, mpg, cylinders, displacement,
horsepower, weight, acceleration, model year, origin.  Files may carry CRLF
endings, two header lines, short lines, blank lines, a trailing ``;``, ``NaN``
and ``0`` for missing measurements, and origins in other case or with spaces.

Every line is parsed once into a fields array inside the scan stage; the jobs
are then plain filters and small aggregations (a few groups), so each runs as
one scan stage plus one tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import DECIMAL_TEXT, parse_decimal
from ledgerloom.functions.text import field
from ledgerloom.operators.quarantine import first_failure, publish_split
from ledgerloom.operators.aggregates import frequency_above, frequency_where, frequency_with_leader
from ledgerloom.operators.ranking import best_per_group
from ledgerloom.operators.rows import normalise_choice
from ledgerloom.operators.sketches import group_quantiles
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.files import split_lines
from ledgerloom.sources.tables import load_table

# Canonical origin spellings.
ORIGINS = ("US", "Europe", "Japan")
# Numeric fields of a car line: (name, 1-based position).
MEASURES = (
    ("mpg", 2), ("cylinders", 3), ("displacement", 4), ("horsepower", 5),
    ("weight", 6), ("acceleration", 7), ("model", 8),
)
# Measurements where NaN or 0 mean "not measured".
MISSING_AS_ZERO = ("mpg", "horsepower", "weight")
WHOLE_NUMBERS = ("cylinders", "model")

CAR_COLUMNS = [
    "file_name", "line_no", "car", "mpg", "cylinders", "displacement", "horsepower",
    "weight", "acceleration", "model", "origin",
]


def car_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines without the trailing CR, with ``fields`` split on ';' (trailing empties dropped)."""
    return split_lines(read_input(spark, input_dir, "car_lines"), ";")


def _is_nan(raw: Column) -> Column:
    return F.trim(raw) == "NaN"


def parse_cars(lines: DataFrame) -> DataFrame:
    """Tag every line as a car (typed columns) or with the reason it is not one.

    A car line has exactly nine fields, fields 2-8 are decimal numbers (spaces
    around them ignored; 'NaN' accepted where it means a missing measurement)
    and cylinders and model year are whole numbers.  NaN and 0 in mpg,
    horsepower and weight become NULL.
    """
    f = F.col("fields")
    checks = [
        ("blank", F.trim(F.col("value")) != ""),
        ("field_count", F.size(f) == 9),
    ]
    values = {}
    for name, pos in MEASURES:
        raw = field(f, pos)
        ok = F.trim(raw).rlike(DECIMAL_TEXT)
        if name in MISSING_AS_ZERO:
            ok = ok | _is_nan(raw)
        value = parse_decimal(raw)
        if name in WHOLE_NUMBERS:
            ok = ok & (value == F.floor(value))
        checks.append((f"bad_{name}", ok))
        if name in MISSING_AS_ZERO:
            value = F.when(value != 0, value)
        values[name] = value
    typed = lines.select(
        "file_name", "line_no", "value",
        field(f, 1).alias("car"),
        values["mpg"].alias("mpg"),
        values["cylinders"].cast("int").alias("cylinders"),
        values["displacement"].alias("displacement"),
        values["horsepower"].alias("horsepower"),
        values["weight"].alias("weight"),
        values["acceleration"].alias("acceleration"),
        values["model"].cast("int").alias("model"),
        field(f, 9).alias("origin"),
        first_failure(checks).alias("reason"),
    )
    return typed


def cars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parsed car lines (rejected lines dropped), repeats kept."""
    parsed = parse_cars(car_fields(spark, input_dir))
    return parsed.where(F.col("reason").isNull()).select(*CAR_COLUMNS)


def cars_with_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cars whose origin is US, Europe or Japan (case and spaces ignored), canonically spelled."""
    c = cars(spark, input_dir).withColumn("origin", normalise_choice("origin", ORIGINS))
    return c.where(F.col("origin").isNotNull())


# --------------------------------------------------------------------------- loads


def cars_clean_load(
    spark: SparkSession, input_dir: str, table: str = "ledgerloom.cars", quarantine_table: str = "ledgerloom.cars_quarantine"
) -> DataFrame:
    """Publish the typed cars table and a quarantine of lines that are not cars.

    Lines are parsed and tagged in one pass and staged once, partitioned by
    outcome; the cars table and the quarantine (file, line number, raw line,
    reason) are loaded from the staged data.
    """
    out = fresh_dir(spark, "cars_clean_load")
    tagged = parse_cars(car_fields(spark, input_dir))
    good, bad, _ = publish_split(spark, tagged, "reason", f"{out}/staged")
    load_table(good.select(*CAR_COLUMNS), table, mode="overwrite")
    load_table(bad.select("file_name", "line_no", "value", "reason"), quarantine_table, mode="overwrite")
    return spark.table(table)


_CAR_LINES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value,
         string_split(regexp_replace(regexp_replace(value, '\r$', ''), ';+$', ''), ';') AS f
  FROM car_lines
)"""

_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

CARS_CLEAN_LOAD_SQL = _CAR_LINES_SQL + rf""", typed AS (
  SELECT file_name, line_no, f[1] AS car,
         CASE WHEN regexp_full_match(trim(f[2], ' '), {_DEC}) THEN CAST(trim(f[2], ' ') AS DOUBLE) END AS mpg,
         CASE WHEN regexp_full_match(trim(f[3], ' '), {_DEC}) THEN CAST(trim(f[3], ' ') AS DOUBLE) END AS cyl,
         CASE WHEN regexp_full_match(trim(f[4], ' '), {_DEC}) THEN CAST(trim(f[4], ' ') AS DOUBLE) END AS displacement,
         CASE WHEN regexp_full_match(trim(f[5], ' '), {_DEC}) THEN CAST(trim(f[5], ' ') AS DOUBLE) END AS hp,
         CASE WHEN regexp_full_match(trim(f[6], ' '), {_DEC}) THEN CAST(trim(f[6], ' ') AS DOUBLE) END AS weight,
         CASE WHEN regexp_full_match(trim(f[7], ' '), {_DEC}) THEN CAST(trim(f[7], ' ') AS DOUBLE) END AS acceleration,
         CASE WHEN regexp_full_match(trim(f[8], ' '), {_DEC}) THEN CAST(trim(f[8], ' ') AS DOUBLE) END AS model,
         f[9] AS origin,
         len(f) = 9 AS nine,
         trim(f[2], ' ') = 'NaN' AS mpg_nan, trim(f[5], ' ') = 'NaN' AS hp_nan,
         trim(f[6], ' ') = 'NaN' AS weight_nan
  FROM lines WHERE trim(value, ' ') <> ''
)
SELECT file_name, line_no, car,
       CASE WHEN mpg <> 0 THEN mpg END AS mpg, CAST(cyl AS INTEGER) AS cylinders, displacement,
       CASE WHEN hp <> 0 THEN hp END AS horsepower, CASE WHEN weight <> 0 THEN weight END AS weight,
       acceleration, CAST(model AS INTEGER) AS model, origin
FROM typed
WHERE nine AND (mpg IS NOT NULL OR mpg_nan) AND cyl IS NOT NULL AND cyl = floor(cyl)
  AND displacement IS NOT NULL AND (hp IS NOT NULL OR hp_nan) AND (weight IS NOT NULL OR weight_nan)
  AND acceleration IS NOT NULL AND model IS NOT NULL AND model = floor(model)
"""


# --------------------------------------------------------------------------- counts


def cars_horsepower_over_200(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cars per horsepower value strictly above 200 (field 5, header and junk skipped)."""
    hp = parse_decimal(field(F.col("fields"), 5))
    lines = car_fields(spark, input_dir).select(hp.alias("horsepower"))
    return frequency_above(lines, "horsepower", 200, out="n_cars")


CARS_HORSEPOWER_OVER_200_SQL = _CAR_LINES_SQL + rf"""
SELECT CAST(trim(f[5], ' ') AS DOUBLE) AS horsepower, count(*) AS n_cars
FROM lines
WHERE regexp_full_match(trim(f[5], ' '), {_DEC}) AND CAST(trim(f[5], ' ') AS DOUBLE) > 200
GROUP BY 1
"""


def light_cars_by_cylinders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cars lighter than 2500 per cylinder count, for cylinder texts '3', '4' and '6'."""
    f = F.col("fields")
    lines = car_fields(spark, input_dir).select(
        field(f, 3).alias("cyl_text"), parse_decimal(field(f, 6)).alias("weight")
    )
    counts = frequency_where(lines, "cyl_text", ["3", "4", "6"], F.col("weight") < 2500, out="n_cars")
    return counts.select(F.col("cyl_text").cast("int").alias("cylinders"), "n_cars")


LIGHT_CARS_BY_CYLINDERS_SQL = _CAR_LINES_SQL + rf"""
SELECT CAST(f[3] AS INTEGER) AS cylinders, count(*) AS n_cars
FROM lines
WHERE f[3] IN ('3', '4', '6') AND regexp_full_match(trim(f[6], ' '), {_DEC})
  AND CAST(trim(f[6], ' ') AS DOUBLE) < 2500
GROUP BY 1
"""


def model75_cars_by_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Model-year-75 cars per origin text (case kept), flagging the origin with most cars."""
    f = F.col("fields")
    lines = car_fields(spark, input_dir).select(
        field(f, 8).alias("model_text"), field(f, 9).alias("origin")
    )
    matching = lines.where(
        (F.col("model_text") == "75") & F.lower("origin").isin([o.lower() for o in ORIGINS])
    )
    return frequency_with_leader(matching, "origin", out="n_cars").select("origin", "n_cars", "is_leader")


MODEL75_CARS_BY_ORIGIN_SQL = _CAR_LINES_SQL + r"""
, counts AS (
  SELECT f[9] AS origin, count(*) AS n_cars FROM lines
  WHERE f[8] = '75' AND lower(f[9]) IN ('us', 'europe', 'japan') GROUP BY 1
)
SELECT origin, n_cars,
       row_number() OVER (ORDER BY n_cars DESC, origin ASC) = 1 AS is_leader
FROM counts
"""


def car_stats_by_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per origin and model year: cars, mean/max/min mpg, mean/max horsepower."""
    c = cars_with_origin(spark, input_dir)
    return c.groupBy("origin", "model").agg(
        F.count(F.lit(1)).alias("n_cars"),
        F.avg("mpg").alias("mean_mpg"),
        F.max("mpg").alias("max_mpg"),
        F.min("mpg").alias("min_mpg"),
        F.avg("horsepower").alias("mean_horsepower"),
        F.max("horsepower").alias("max_horsepower"),
    )


_CARS_WITH_ORIGIN_SQL = CARS_CLEAN_LOAD_SQL.rstrip().replace(
    "SELECT file_name, line_no, car,\n       CASE WHEN mpg",
    "SELECT file_name, line_no, car, CASE lower(trim(origin, ' ')) WHEN 'us' THEN 'US' "
    "WHEN 'europe' THEN 'Europe' WHEN 'japan' THEN 'Japan' END AS norm_origin,\n       CASE WHEN mpg",
)

CAR_STATS_BY_ORIGIN_SQL = f"""
WITH cars AS ({_CARS_WITH_ORIGIN_SQL})
SELECT norm_origin AS origin, model, count(*) AS n_cars, avg(mpg) AS mean_mpg, max(mpg) AS max_mpg,
       min(mpg) AS min_mpg, avg(horsepower) AS mean_horsepower, max(horsepower) AS max_horsepower
FROM cars WHERE norm_origin IS NOT NULL GROUP BY 1, 2
"""


def best_mpg_car_per_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per origin and cylinder count, the car with the highest mpg (ties: file, then line)."""
    c = cars_with_origin(spark, input_dir).where(F.col("mpg").isNotNull())
    best = best_per_group(
        c, ["origin", "cylinders"],
        [("mpg", "desc"), ("file_name", "asc"), ("line_no", "asc")], ["car"],
    )
    return best.select("origin", "cylinders", "car", "mpg", "file_name", "line_no")


BEST_MPG_CAR_PER_ORIGIN_SQL = f"""
WITH cars AS ({_CARS_WITH_ORIGIN_SQL}), ranked AS (
  SELECT norm_origin AS origin, cylinders, car, mpg, file_name, line_no,
         row_number() OVER (PARTITION BY norm_origin, cylinders
                            ORDER BY mpg DESC, file_name ASC, line_no ASC) AS rn
  FROM cars WHERE norm_origin IS NOT NULL AND mpg IS NOT NULL
)
SELECT origin, cylinders, car, mpg, file_name, line_no FROM ranked WHERE rn = 1
"""


def approx_mpg_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per origin: cars with mpg, and approximate median and 90th percentile of mpg."""
    c = cars_with_origin(spark, input_dir).where(F.col("mpg").isNotNull())
    return group_quantiles(c, ["origin"], "mpg", [0.5, 0.9], ["p50_mpg", "p90_mpg"], count_col="n_cars")


# --------------------------------------------------------------------------- models


def model_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cars with every measurement present: the rows the models learn from."""
    c = cars(spark, input_dir)
    cols = [n for n, _ in MEASURES]
    cond = F.lit(True)
    for n in cols:
        cond = cond & F.col(n).isNotNull()
    return c.where(cond)


def car_mpg_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordinary least squares of mpg on the six other measurements; coefficients and r2."""
    from ledgerloom.operators.models import least_squares

    features = [n for n, _ in MEASURES if n != "mpg"]
    rows = stage(model_rows(spark, input_dir), fresh_dir(spark, "car_mpg_regression"))
    return least_squares(rows, "mpg", features)


def car_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each car's cluster among cars of similar size, power and economy (k-means, k=4).

    Features are standardised displacement, weight, horsepower and mpg.
    """
    from ledgerloom.operators.models import kmeans_clusters

    rows = stage(model_rows(spark, input_dir), fresh_dir(spark, "car_clusters"))
    return kmeans_clusters(
        rows, ["displacement", "weight", "horsepower", "mpg"], k=4,
        keep=["file_name", "line_no", "car", "origin"],
    )


def car_origin_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict origin from the measurements; accuracy on held-out cars per true origin."""
    from ledgerloom.operators.models import classify_holdout

    rows = model_rows(spark, input_dir).withColumn("origin", normalise_choice("origin", ORIGINS))
    rows = stage(rows.where(F.col("origin").isNotNull()), fresh_dir(spark, "car_origin_classifier"))
    features = [n for n, _ in MEASURES]
    return classify_holdout(rows, "origin", features)


def car_line_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per export file: lines read, car lines, and rejected lines by reason.

    A data-quality report over the same parse as ``cars_clean_load``; reasons
    are the first failing check (blank, field count, or the first field that is
    not a number).
    """
    tagged = parse_cars(car_fields(spark, input_dir))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_cars"),
        F.count_if(F.col("reason") == "blank").alias("n_blank"),
        F.count_if(F.col("reason") == "field_count").alias("n_wrong_field_count"),
        F.count_if(F.col("reason").startswith("bad_")).alias("n_bad_number"),
    )


CAR_LINE_QUALITY_SQL = f"""
WITH cars AS ({CARS_CLEAN_LOAD_SQL}), lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS value,
         string_split(regexp_replace(regexp_replace(value, '\\r$', ''), ';+$', ''), ';') AS f
  FROM car_lines
)
SELECT l.file_name, count(*) AS n_lines, count(c.line_no) AS n_cars,
       count(*) FILTER (WHERE trim(l.value, ' ') = '') AS n_blank,
       count(*) FILTER (WHERE trim(l.value, ' ') <> '' AND len(l.f) <> 9) AS n_wrong_field_count,
       count(*) FILTER (WHERE trim(l.value, ' ') <> '' AND len(l.f) = 9 AND c.line_no IS NULL) AS n_bad_number
FROM lines l LEFT JOIN cars c ON l.file_name = c.file_name AND l.line_no = c.line_no
GROUP BY l.file_name
"""
