"""Column parsers on hand-made odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    byte_length,
    integer_value,
    is_signed_number,
    parse_compact_date,
    parse_decimal,
    parse_iso_date,
    parse_money,
    split_fields,
    strip_quotes,
    strip_trailing_cr,
    words,
)
from ledgerloom.operators.rows import parity_route


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_parse_decimal_shapes(spark):
    values = ["3504.", " 130.0 ", ".5", "-2", "+7", "NaN", "1e3", "", None, "N/A", "200.0", "1,5"]
    assert _one(spark, values, parse_decimal) == [
        3504.0, 130.0, 0.5, -2.0, 7.0, None, None, None, None, None, 200.0, None
    ]


def test_parse_money_shapes(spark):
    values = ["36748.74", "  88.10", "-4.5", "12", "12,50", "1.2e3", "NaN", "", None, "1.234", "0.00"]
    assert _one(spark, values, parse_money) == [
        Decimal("36748.74"), Decimal("88.10"), Decimal("-4.50"), Decimal("12.00"),
        None, None, None, None, None, None, Decimal("0.00"),
    ]


def test_money_truncates_toward_zero(spark):
    values = ["36748.74", "-4.5", "0.99"]
    out = _one(spark, values, lambda c: parse_money(c).try_cast("int"))
    assert out == [36748, -4, 0]


def test_integer_value_and_parity(spark):
    values = ["42", "-7", " 73", "-0", "88.5", "7x", "", None, "NaN", "123456789012345678901234567890123456789012"]
    assert _one(spark, values, parity_route) == [
        "even", "odd", "odd", "even", "other", "other", "other", "other", "other", "even"
    ]
    big = _one(spark, values[-1:], integer_value)[0]
    assert big > 100


def test_signed_number(spark):
    values = ["12", "-3.25", " 7 ", "7.", ".5", "NaN", "7x", "", None]
    assert _one(spark, values, is_signed_number) == [True, True, True, False, False, False, False, False, False]


def test_dates_are_strict(spark):
    values = ["2015-02-28", "2015-02-30", "2015-2-28", "20150105", "NULL", " 2015-01-01", None]
    assert _one(spark, values, parse_iso_date) == [dt.date(2015, 2, 28), None, None, None, None, None, None]
    assert _one(spark, ["20100101", "20101301", "2010010", "2010-101"], parse_compact_date) == [
        dt.date(2010, 1, 1), None, None, None
    ]


def test_split_drops_trailing_empty_fields(spark):
    values = ["a;b;;", "a;;b", ";;", "", "x;y\r", "a;b; "]
    out = _one(spark, values, lambda c: split_fields(strip_trailing_cr(c), ";"))
    assert out == [["a", "b"], ["a", "", "b"], [""], [""], ["x", "y"], ["a", "b", " "]]


def test_words_and_bytes(spark):
    # Made-up lines: tabs, repeated spaces, CR, form feed, accents and a non-Latin word.
    values = ["The  end.\tthe\r", "  ", "café\fслово x"]
    assert _one(spark, values, words) == [["The", "end.", "the"], [], ["café", "слово", "x"]]
    assert _one(spark, ["café au lait!!", "ééééééééééééé x"], byte_length) == [15, 28]


def test_strip_quotes(spark):
    assert _one(spark, ['"0027287599"', 'a"b', None], strip_quotes) == ["0027287599", "ab", None]


def test_read_lenient_and_read_delimited(spark):
    from ledgerloom.sources.files import read_delimited, read_lenient

    # Made-up comma lines in the shape of a transactions export: a bad date, a fraction
    # in an INT column, junk amounts, a short line and a header.
    lines = spark.createDataFrame(
        [("f", 1, "store_id,txn_dt,txn_amt"), ("f", 2, "101,2015-01-02,36748.74"),
         ("f", 3, "102,2015-02-30,-4.5\r"), ("f", 4, "103,2015-03-01,NaN"), ("f", 5, "104")],
        "file_name string, line_no long, value string",
    )
    layout = [("store_id", 1, "int"), ("txn_dt", 2, "date"), ("txn_amt", 3, "double"), ("whole", 3, "int")]
    got = [tuple(r)[2:] for r in read_lenient(lines, ",", layout).orderBy("line_no").collect()]
    assert got == [
        (None, None, None, None), (101, dt.date(2015, 1, 2), 36748.74, 36748),
        (102, None, -4.5, -4), (103, dt.date(2015, 3, 1), None, None), (104, None, None, None),
    ]
    strict = read_delimited(lines, ",", [("store_id", 1, "int"), ("txn_amt", 3, "double")], required=["store_id", "txn_amt"])
    assert [tuple(r)[2:] for r in strict.orderBy("line_no").collect()] == [(101, 36748.74), (102, -4.5)]


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    from ledgerloom.functions.dates import instant_as_ntz, ntz_as_instant, ntz_hour_start, ntz_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on a spring-forward day does not exist in that zone; as a wall-clock it is fine.
        df = spark.sql("SELECT CAST('2006-04-02 02:30:00.123456' AS TIMESTAMP_NTZ) AS t")
        row = df.select(
            ntz_micros("t").alias("m"), ntz_hour_start("t").alias("h"),
            instant_as_ntz(ntz_as_instant("t")).alias("back"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = dt.datetime(2006, 4, 2, 2, 30, 0, 123456)
    assert row["m"] == int((want - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    assert row["h"] == dt.datetime(2006, 4, 2, 2, 0)
    assert row["back"] == want
