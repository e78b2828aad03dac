"""Column functions: pricing, rounding, calendar and form parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from millstone.functions import calendar, parsing, pricing


def test_pricing_rounds_each_amount_from_exact_values(spark):
    df = spark.createDataFrame(
        [(D("0.25"), D("10.01"), D("16.10")), (D("1.50"), D("0.15"), None), (D("-2.00"), D("0.25"), D("10.00"))],
        "q decimal(10,2), p decimal(10,2), r decimal(5,2)")
    amounts = pricing.priced(F.col("q"), F.col("p"), F.col("r"))
    rows = df.select(amounts["subtotal"], amounts["tax_amount"], amounts["total_price"]).collect()
    assert [tuple(r) for r in rows] == [
        (D("2.50"), D("0.40"), D("2.91")),   # 2.5025 + 0.4029025 = 2.9054025
        (D("0.23"), D("0.00"), D("0.23")),   # doubles would give 0.22
        (D("-0.50"), D("-0.05"), D("-0.55")),
    ]


def test_mean_rounds_halves_toward_positive_infinity(spark):
    df = spark.createDataFrame([(D("82559.00"), 2), (D("-5.00"), 2), (D("330232.50"), 8), (D("0"), 0)],
                               "s decimal(22,2), n bigint")
    got = [r[0] for r in df.select(calendar.round_half_up_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [41280, -2, 41279, 0]


def test_utc_day_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Karachi")
        assert df.select(calendar.utc_date("ts")).first()[0] == dt.date(2024, 6, 30)
        assert df.select(calendar.month_key("ts")).first()[0] == "2024-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_form_number_parsing(spark):
    texts = [" 12 ", "0", "12kg", "-2", "1,250", "٣٥", "3.456", "7.5", "", None, "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    nums = [r[0] for r in df.select(parsing.parse_number("t", "decimal(10,2)")).collect()]
    assert nums == [D("12.00"), D("0.00"), None, D("-2.00"), None, None, None, D("7.50"), None, None, None]
    ids = [r[0] for r in df.select(parsing.parse_id("t")).collect()]
    assert ids == [12, None, None, None, None, None, None, None, None, None, None]
    given = [r[0] for r in df.select(parsing.supplied("t")).collect()]
    assert given == [True, True, True, True, True, True, True, True, False, False, True]


def test_enum_and_flag_parsing(spark):
    df = spark.createDataFrame([("Cash",), (" BANK_TRANSFER ",), ("deposit",), ("1",), ("False",)], "t string")
    enums = [r[0] for r in df.select(parsing.parse_enum("t", ("cash", "bank_transfer"))).collect()]
    assert enums == ["cash", "bank_transfer", None, None, None]
    flags = [r[0] for r in df.select(parsing.parse_flag("t")).collect()]
    assert flags == [None, None, None, True, False]


def test_day_filters_keep_the_last_second_of_the_end_day(spark):
    from millstone.operators.filters import filter_channel, filter_dates

    utc = dt.timezone.utc
    df = spark.createDataFrame([
        (1, dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=utc), "phone"),
        (2, dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=utc), "phone"),
        (3, dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=utc), "website"),
        (4, dt.datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=utc), "phone"),
    ], "id long, created_at timestamp, sales_channel string")
    kept = filter_dates(df, dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert sorted(r.id for r in filter_dates(df, None, dt.date(2024, 6, 30)).collect()) == [1, 3, 4]
    assert sorted(r.id for r in filter_channel(kept, "phone").collect()) == [1]
    assert filter_channel(df, "").count() == 4


def test_round_whole_and_calendar_columns(spark):
    df = spark.createDataFrame([(D("2.5"), dt.datetime(2024, 3, 9, 23, 30, tzinfo=dt.timezone.utc)),
                                (D("-2.5"), dt.datetime(2024, 12, 31, 0, 0, tzinfo=dt.timezone.utc))],
                               "x decimal(10,2), ts timestamp")
    assert [r[0] for r in df.select(pricing.round_whole(F.col("x"))).collect()] == [3, -2]
    cols = calendar.calendar_columns(df, "ts").select("day", "month_number", "year", "month", "display_date")
    assert [tuple(r) for r in cols.collect()] == [
        (dt.date(2024, 3, 9), 3, 2024, "2024-03", "3/9/2024"),
        (dt.date(2024, 12, 31), 12, 2024, "2024-12", "12/31/2024"),
    ]


def test_append_rows_sets_ids_defaults_and_times(spark):
    from millstone.operators.maintenance.common import append_rows

    now = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(5, "a", "x", now, now)], "id long, name string, kind string, "
                                                             "created_at timestamp, updated_at timestamp")
    rows = spark.createDataFrame([(2, "b", None), (7, "c", "y")], "seq long, name string, kind string")
    out = append_rows(table, rows, now, {"kind": "Both"})
    assert sorted((r.id, r.name, r.kind) for r in out.collect()) == [(5, "a", "x"), (7, "b", "Both"), (12, "c", "y")]
