"""Results that depend on UTC calendar days do not change with the session
time zone."""

from __future__ import annotations

import pytest

from millstone.plans import dashboard, ingest, reports


@pytest.mark.parametrize("job", [
    dashboard.period_kpis, dashboard.new_customers, reports.monthly_trend, reports.report_revenue,
    reports.payment_summary, ingest.export_sales,
], ids=lambda j: j.__name__)
def test_same_results_under_another_session_zone(spark, small_dir, job):
    def rows():
        return sorted(tuple(r) for r in job(spark, small_dir).collect())

    in_utc = rows()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job", [
    reports.report_document, dashboard.dashboard_document,
], ids=lambda j: j.__name__)
def test_documents_ignore_the_session_zone(spark, small_dir, job):
    first = job(spark, small_dir).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert job(spark, small_dir).collect() == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_form_parsing_and_pricing_without_ansi_mode(spark, small_dir):
    from millstone.plans import maintenance

    with_ansi = sorted(tuple(r) for r in maintenance.record_sales(spark, small_dir).collect())
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert sorted(tuple(r) for r in maintenance.record_sales(spark, small_dir).collect()) == with_ansi
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
