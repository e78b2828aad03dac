"""Invoices and the demand forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millstone.operators import forecast, returning
from millstone.plans import outlook
from millstone.sources.tables import Tables
from tests.compare import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invoices_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = outlook.monthly_invoices(spark, data_dir)
    con = duck(data_dir)
    assert_same(spark_rows(found), duck_rows(con, outlook.MONTHLY_INVOICES_SQL))
    revenue = con.execute("SELECT sum(total_price) FROM (SELECT DISTINCT * FROM sale_records) WHERE customer_id IN (SELECT id FROM customers)").fetchone()[0]
    assert found.agg(F.sum("total_amount")).first()[0] == revenue


def test_forecast_beats_repeating_the_last_month_and_knows_no_later_sales(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = outlook.demand_forecast(spark, small_dir).collect()
    products = t.products.count()
    assert len(rows) == 6 * products and all(r.forecast >= 0 for r in rows)
    assert {r.month for r in rows if r.actual is None} == {dt.date(2025, m, 1) for m in (1, 2, 3)}
    monthly = {(r.product_id, r.month): float(r.quantity) for r in forecast.monthly_quantities(t).collect()}
    tested = [r for r in rows if r.actual is not None]
    assert all(float(r.actual) == monthly.get((r.product_id, r.month), 0) for r in tested)
    last = dt.date(2024, 9, 1)
    repeated = sum(abs(monthly.get((r.product_id, last), 0) - float(r.actual)) for r in tested)
    assert sum(abs(r.forecast - float(r.actual)) for r in tested) < repeated

    t.__dict__["sales"] = t.sales.where(F.col("created_at") < dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc))
    blind = forecast.demand_forecast(t, dt.date(2025, 1, 1)).where("actual is not null").collect()
    assert {(r.product_id, r.month): r.forecast for r in blind} == pytest.approx({(r.product_id, r.month): r.forecast for r in tested})


def test_chances_to_return_beat_any_single_one_and_know_no_later_sales(spark, small_dir):
    rows = outlook.returning_customers(spark, small_dir).collect()
    assert {r.quarter for r in rows if r.bought is None} == {dt.date(2025, 1, 1)} and all(0 <= r.probability <= 1 for r in rows)
    tested = {r.customer_id: r for r in rows if r.bought is not None}
    assert len(tested) > 500 and {r.quarter for r in tested.values()} == {dt.date(2024, 10, 1)}
    share = sum(r.bought for r in tested.values()) / len(tested)
    assert sum((r.probability - r.bought) ** 2 for r in tested.values()) < 0.95 * sum((share - r.bought) ** 2 for r in tested.values())

    t = Tables(spark, small_dir)
    t.__dict__["sales"] = t.sales.where(F.col("created_at") < dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc))
    blind = returning.returning_customers(t, dt.date(2025, 1, 1)).where("bought is not null").collect()
    assert {r.customer_id: r.probability for r in blind} == pytest.approx({i: r.probability for i, r in tested.items()})
