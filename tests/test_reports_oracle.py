"""Report and dashboard jobs against equivalent DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from millstone.plans import dashboard as d
from millstone.plans import reports as r
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (d.total_revenue, d.TOTAL_REVENUE_SQL, False),
    (d.total_sales, d.TOTAL_SALES_SQL, False),
    (d.total_customers, d.TOTAL_CUSTOMERS_SQL, False),
    (d.pending_payments, d.PENDING_PAYMENTS_SQL, False),
    (d.channels_count, d.CHANNELS_COUNT_SQL, False),
    (d.payment_type_totals, d.PAYMENT_TYPE_TOTALS_SQL, False),
    (d.customer_type_totals, d.CUSTOMER_TYPE_TOTALS_SQL, False),
    (d.channel_performance, d.CHANNEL_PERFORMANCE_SQL, False),
    (d.new_customers, d.NEW_CUSTOMERS_SQL, False),
    (d.recent_sales, d.RECENT_SALES_SQL, True),
    (d.period_kpis, d.PERIOD_KPIS_SQL, False),
    (d.agent_performance, d.AGENT_PERFORMANCE_SQL, False),
    (d.top_customers, d.TOP_CUSTOMERS_SQL, True),
    (r.report_revenue, r.REPORT_REVENUE_SQL, False),
    (r.report_orders, r.REPORT_ORDERS_SQL, False),
    (r.avg_order_value, r.AVG_ORDER_VALUE_SQL, False),
    (r.active_products_sold, r.ACTIVE_PRODUCTS_SOLD_SQL, False),
    (r.monthly_trend, r.MONTHLY_TREND_SQL, True),
    (r.payment_methods, r.PAYMENT_METHODS_SQL, False),
    (r.customer_type_revenue, r.CUSTOMER_TYPE_REVENUE_SQL, False),
    (r.regional_performance, r.REGIONAL_PERFORMANCE_SQL, True),
    (r.top_products, r.TOP_PRODUCTS_SQL, True),
    (r.regional_report, r.REGIONAL_REPORT_SQL, False),
    (r.payment_summary, r.PAYMENT_SUMMARY_SQL, False),
    (r.city_performance, r.CITY_PERFORMANCE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    got = spark_rows(job(spark, small_dir))
    want = duck_rows(duck(small_dir), sql)
    assert_same(got, want, ordered)
