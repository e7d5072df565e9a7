"""Lenient parsing and small expressions on hand-made values."""

from pyspark.sql import functions as F

from claimflow.functions import is_missing, lenient_bigint, lenient_double, lenient_int, percent_of, utc_date, zip5


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_bigint(spark):
    values = ["00100", " 7 ", "12.5", "1e3", "J1100", "0075T", "none", None, "-3.9", "99999999999999999999"]
    got = [r[0] for r in _one_column(spark, values).select(lenient_bigint("v")).collect()]
    assert got == [100, 7, 12, None, None, None, None, None, -3, None]


def test_lenient_int_out_of_range_is_null(spark):
    got = [r[0] for r in _one_column(spark, ["2012", "3000000000", " 1999.0 "]).select(lenient_int("v")).collect()]
    assert got == [2012, None, 1999]


def test_lenient_double(spark):
    values = [" 7 ", "12.0", "2.5", "1,234", "n/a", "", "NaN", ".5", "1e3", None]
    got = [r[0] for r in _one_column(spark, values).select(lenient_double("v")).collect()]
    assert got == [7.0, 12.0, 2.5, None, None, None, None, 0.5, 1000.0, None]


def test_zip5(spark):
    got = [r[0] for r in _one_column(spark, ["021390001", "02139", "213", None]).select(zip5("v")).collect()]
    assert got == ["02139", "02139", "213", None]


def test_is_missing_text(spark):
    got = [r[0] for r in _one_column(spark, [None, "NaN", "nan", "NA", "", "abc"]).select(is_missing("v")).collect()]
    assert got == [True, True, True, False, False, False]


def test_is_missing_double(spark):
    got = [r[0] for r in _one_column(spark, [1.0, float("nan"), None], "double").select(is_missing("v", "double")).collect()]
    assert got == [False, True, True]


def test_percent_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(1, 4), (1, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(percent_of("a", "b")).collect()] == [25.0, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 23:30 in Los Angeles is 07:30 the next day in UTC.
        day = spark.range(1).select(utc_date(F.to_timestamp(F.lit("2018-01-01 23:30:00")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2018-01-02"


def test_tabs_and_line_breaks_around_numbers_are_ignored(spark):
    row = spark.createDataFrame([("\t12.5\r\n", "\n7\t")], "a string, b string").select(lenient_double("a"), lenient_int("b")).first()
    assert tuple(row) == (12.5, 7)
