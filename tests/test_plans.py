"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from millstone.plans import dashboard, listings, quality, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark, small_dir):
    text = plan_text(reports.report_revenue(spark, small_dir))
    assert "GreaterThanOrEqual(created_at,2024-01-01" in text
    assert "LessThan(created_at,2024-07-01" in text
    # Only the four columns the report needs are read from the sales extract.
    assert "ReadSchema: struct<id:bigint,customer_id:bigint,total_price:decimal(12,2),created_at:timestamp>" in text


def _nodes(text: str) -> dict[int, str]:
    """Node number -> details block of a formatted plan."""
    blocks = {}
    for block in text.split("\n\n")[1:]:
        head = block.strip().splitlines()[0] if block.strip() else ""
        if head.startswith("("):
            blocks[int(head[1:head.index(")")])] = block
    return blocks


@pytest.mark.parametrize("job", [reports.regional_performance, reports.report_revenue, reports.city_performance,
                                 dashboard.customer_type_totals], ids=lambda j: j.__name__)
def test_sales_are_summed_per_customer_before_any_join(spark, small_dir, job):
    nodes = _nodes(plan_text(job(spark, small_dir)))
    first_join = min(n for n, b in nodes.items() if "Join" in b.splitlines()[0])
    per_customer = [n for n, b in nodes.items()
                    if "HashAggregate" in b.splitlines()[0] and "Keys [1]: [customer_id" in b]
    assert per_customer and min(per_customer) < first_join


@pytest.mark.parametrize("job", [
    reports.report_document, dashboard.dashboard_document, listings.customer_profiles, reports.top_products,
    quality.check_foreign_keys, quality.sale_amount_audit, listings.sales_ledger,
], ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_report_document_scans_sales_once(spark, small_dir):
    from millstone.operators.reports import report_document
    from millstone.sources.tables import Tables

    text = plan_text(report_document(Tables(spark, small_dir)))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "sale_records" in line]
    assert len(scans) == 1


def test_unknown_key_sets_give_the_same_answer_without_broadcast(spark, small_dir, monkeypatch):
    from millstone.operators import keys
    from millstone.operators.dashboard import recent_sales
    from millstone.operators.quality import check_foreign_keys
    from millstone.sources.tables import Tables

    t = Tables(spark, small_dir)
    latest = [tuple(r) for r in recent_sales(t.sales, t.customers).collect()]
    orphans = sorted(map(tuple, check_foreign_keys(t).collect()))
    monkeypatch.setattr(keys, "BROADCAST_KEY_LIMIT", -1)   # every key set counts as too big
    assert [tuple(r) for r in recent_sales(t.sales, t.customers).collect()] == latest
    assert sorted(map(tuple, check_foreign_keys(t).collect())) == orphans


@pytest.mark.parametrize("share", [0.01, 0.001])
def test_hot_key_set_is_bounded_and_finds_the_wholesale_buyer(spark, small_dir, share):
    from millstone.operators.keys import hot_keys
    from millstone.sources.tables import Tables

    sales = Tables(spark, small_dir).sales
    hot = {r[0] for r in hot_keys(sales, "customer_id", share).collect()}
    assert len(hot) <= 1 / share
    assert 17 in hot
    total = sales.count()
    counts = {r[0]: r[1] for r in sales.groupBy("customer_id").count().collect()}
    assert hot == {k for k, n in counts.items() if k is not None and n > total * share}
