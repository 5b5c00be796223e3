"""Column functions: UTC days and hours, ages, tokens and report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions import timefmt, tokens


def test_utc_day_and_hour(spark):
    row = spark.range(1).select(
        timefmt.utc_date_from_ms(F.lit(1646456991000)).alias("d"),
        timefmt.utc_hour_from_ms(F.lit(1646456991000)).alias("h"),
        timefmt.utc_hour_from_ms(F.lit(-1)).alias("neg"),
    ).first()
    assert row["d"] == dt.date(2022, 3, 5) and row["h"] == "05" and row["neg"] == "23"


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2004, 2, 29), dt.date(2023, 2, 28)), (dt.date(2004, 2, 29), dt.date(2023, 3, 1)),
         (None, dt.date(2023, 3, 1)), (dt.date(2030, 1, 1), dt.date(2025, 1, 1))],
        "b date, a date",
    )
    ages = [r[0] for r in df.select(timefmt.completed_years(F.col("b"), F.col("a"))).collect()]
    assert ages == [18, 19, None, -5]


def test_datetime_text_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = spark.range(1).select(
            F.unix_seconds(timefmt.parse_utc_datetime(F.lit("2025-03-15 23:59:59"))).alias("s"),
            timefmt.utc_hour_of(timefmt.parse_utc_datetime(F.lit("2025-03-15 23:59:59"))).alias("h"),
            timefmt.parse_utc_datetime(F.lit("garbage")).alias("bad"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == 1742083199 and row["h"] == "23" and row["bad"] is None


def test_tokens(spark):
    df = spark.createDataFrame([("小米10 Pro手机, RED-plate",), ("Ｂｏｒｅｖｉｋ 28　充电宝",), (None,)], "s string")
    got = [r[0] for r in df.select(tokens.tokens(F.col("s"))).collect()]
    assert got[0] == ["小", "米", "10", "pro", "手", "机", "red", "plate"]
    assert got[1] == ["ｂｏｒｅｖｉｋ", "28", "充", "电", "宝"]
    assert got[2] is None


def test_match_all_tokens(spark):
    name = "小米10 Pro手机"
    cases = [("手机 小米", True), ("PRO", True), ("小米 电视", False), ("", False), ("  ", False)]
    df = spark.createDataFrame([(name, q) for q, _ in cases], "name string, q string")
    got = [r[0] for r in df.select(
        tokens.matches_all(tokens.token_set(F.col("q")), tokens.tokens(F.col("name")))).collect()]
    assert got == [want for _, want in cases]


def test_report_window():
    assert timefmt.report_window("2025-03-31", 7)[:2] == (dt.date(2025, 3, 24), dt.date(2025, 3, 30))
    assert timefmt.report_window(dt.date(2025, 3, 31), 0)[2] == 7
    assert timefmt.report_window(dt.date(2025, 3, 31), None)[2] == 7
    assert timefmt.report_window(dt.date(2025, 3, 31), 1)[:2] == (dt.date(2025, 3, 30),) * 2
