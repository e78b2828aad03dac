"""Report, dashboard and listing results on the hand-built fixture."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from millstone.operators import dashboard, listings, reports
from millstone.operators.filters import SalesFilter
from millstone.sources.tables import Tables
from tests import fixtures


@pytest.fixture(scope="module")
def golden(spark):
    # Sale 3 is delivered twice; sale 9 names an unknown customer (99).
    extra = [(9, 99, 1, "1", "100", "100", "0", "0", "100", "cash", None, "phone")]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="golden-"), fixtures.sale_rows(extra, copies=(3,)))
    return Tables(spark, folder)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_totals_count_every_sale_once(golden):
    assert one(dashboard.total_revenue(golden.sales))[0] == D("4625.75")
    assert one(dashboard.total_sales(golden.sales))[0] == 8
    assert one(dashboard.total_customers(golden.customers))[0] == 5


def test_report_base_needs_an_existing_customer(golden):
    assert one(reports.report_revenue(golden))[0] == D("4525.75")
    assert one(reports.report_orders(golden))[0] == 7
    assert one(reports.avg_order_value(golden))[0] == 647  # 646.5357


def test_pending_excludes_partial_and_null(golden):
    assert tuple(one(dashboard.pending_payments(golden.sales))) == (D("5028.13"), 2)


def test_breakdowns(golden):
    pay = dict(map(tuple, reports.payment_methods(golden).collect()))
    assert pay == {"bank_transfer": D("252.00"), "cheque": D("40.95"), "credit": D("4179.00"), "cash": D("53.80")}
    ctype = dict(map(tuple, dashboard.customer_type_totals(golden.customers, golden.sales).collect()))
    assert ctype == {"B2B": D("4471.95"), "B2C": D("53.80")}
    regions = [tuple(r) for r in reports.regional_performance(golden).collect()]
    assert regions == [("Corva", D("4179.00"), 2), ("Altmark", D("45.42"), 2), ("Isle of Fenn", D("8.38"), 1)]
    top = [(r.product_id, r.units_sold, r.revenue) for r in reports.top_products(golden).collect()]
    assert top == [(6, D("10.00"), D("4179.00")), (3, D("140.00"), D("252.00")), (4, D("60.00"), D("40.95")),
                   (2, D("3.00"), D("32.09")), (1, D("1.00"), D("13.33"))]
    assert [r.id for r in dashboard.recent_sales(golden.sales, golden.customers).collect()] == [7, 6, 5, 4, 3]


def test_payment_summary_buckets(golden):
    row = one(reports.payment_summary(golden))
    assert (row.paid_upfront_amount, row.credit_amount) == (D("305.80"), D("4179.00"))
    assert row.total_revenue - row.paid_upfront_amount - row.credit_amount == D("40.95")  # cheques


def test_empty_filter_gives_zero_row(golden):
    nothing = SalesFilter(start_date=dt.date(2030, 1, 1), end_date=dt.date(2030, 1, 2))
    assert tuple(one(reports.report_totals(golden, nothing))) == (D("0.00"), 0, 0)
    doc = one(reports.report_document(golden, nothing))
    assert (doc.total_revenue, doc.total_orders, doc.monthly, doc.top_products) == (D("0.00"), 0, [], [])
    assert one(reports.payment_summary(golden, nothing)).total_sales == 0


def test_date_bounds_are_inclusive_utc_days(golden):
    one_day = SalesFilter(start_date=dt.date(2023, 11, 7), end_date=dt.date(2023, 11, 7))
    assert one(reports.report_orders(golden, one_day))[0] == 1


def test_region_ignores_case_and_drops_customers_without_province(golden):
    f = SalesFilter(region="cORVA")
    assert one(reports.report_totals(golden, f)).total_orders == 2


def test_customer_type_filter(golden):
    ids = {r["Sale ID"] for r in __import__("millstone.operators.export", fromlist=["x"])
           .sales_export_rows(golden, SalesFilter(customer_type="B2C")).collect()}
    assert ids == {1, 3, 6}


def test_history_names_the_agents_user(golden):
    names = {r.agent_name for r in listings.customer_history(golden).collect()}
    assert names == {"Field Agent"}


def test_listing_filters(golden):
    seg = [r.id for r in listings.products_for_segment(golden, "B2B").collect()]
    assert sorted(seg) == [1, 3, 4, 6]
    assert sorted(r.id for r in listings.products_for_segment(golden, "b2b").collect()) == [1, 2, 3, 4, 6, 7]
    assert sorted(r.id for r in listings.products_by_target(golden, "B2B").collect()) == [3, 6]
    assert listings.customers_by_type(golden, "other").count() == 5


def test_document_parts_agree_with_operators(golden):
    doc = one(reports.report_document(golden))
    assert doc.total_revenue == D("4525.75")
    assert [tuple(m) for m in doc.monthly] == [("2023-11", D("4525.75"))]
    assert doc.active_products == 6
    dash = one(dashboard.dashboard_document(golden.sales, golden.customers, dt.date(2023, 11, 15)))
    assert (dash.total_sales, dash.new_customers, dash.channels_used) == (8, 5, 5)
    assert [r.id for r in dash.recent_sales] == [7, 6, 5, 4, 3]
