"""The report book and its stored monthly results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from millstone.plans import book
from millstone.schema import SCHEMAS
from tests import fixtures
from tests.compare import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = book.report_book(spark, data_dir)
    want = duck_rows(duck(data_dir), book.REPORT_BOOK_SQL)
    assert len(want) > 100
    assert_same(spark_rows(found), want)


def test_new_sales_renew_only_their_month_and_past_periods_follow_customers(spark):
    def later(rows, days):
        return [(*r[:14], *(moment + dt.timedelta(days=days) for moment in r[14:])) for r in rows]

    november = fixtures.sale_rows(copies=(2,))
    december = [(r[0] + 100, *r[1:]) for r in later(fixtures.sale_rows(), 30)]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="book-") + "/data", november + december[:3])
    span = dt.date(2023, 11, 3), dt.date(2023, 12, 2)

    def totals():
        rows = book.report_book(spark, folder, *span).where("sales_channel is null and customer_type is null").collect()
        return {(r.period, str(r.period_start), r.province_id): (r.total_orders, r.active_products) for r in rows}

    first = totals()
    assert first["month", "2023-11-01", None] == (7, 6) and first["year", "2023-01-01", None] == (10, 6)
    assert first["to_date", "2023-11-03", None] == (7, 6)  # November 3 to 7, December 1 and 2
    stored = book.renew_results(spark, folder).parts[book.RESULTS]
    assert book.renew_results(spark, folder).parts[book.RESULTS] == stored

    spark.createDataFrame(december[3:], SCHEMAS["sale_records"]).write.mode("append").parquet(f"{folder}/sale_records.parquet")
    # Customer 1 moves from province 2 to 3, and product 6 is no longer sold.
    moved = [(*c[:8], 3, *c[9:]) if c[0] == 1 else c for c in fixtures.CUSTOMERS]
    products = [(*p[:7], p[0] != 6, *p[8:]) for p in fixtures.PRODUCTS]
    for name, rows in (("customers", moved), ("products", products)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    second = totals()
    renewed = book.renew_results(spark, folder).parts[book.RESULTS]
    assert renewed["2023-11-01"] == stored["2023-11-01"] and renewed["2023-12-01"] != stored["2023-12-01"]
    assert second["month", "2023-12-01", None] == (7, 5)
    assert ("month", "2023-11-01", 2) not in second and second["month", "2023-11-01", 3] == (3, 1)
