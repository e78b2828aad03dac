"""Batch maintenance against one-request-at-a-time Python versions, and
behaviour on small made-up batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from millstone.operators.maintenance import agents, customers, sales
from millstone.operators.maintenance.reseed import reseed_cities
from millstone.schema import SCHEMAS
from millstone.sources.tables import Tables
from tests import bruteforce, fixtures

NOW = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
SALE_FIELDS = ["id", "customer_id", "product_id", "quantity", "price_per_unit", "subtotal", "tax_rate", "tax_amount",
               "total_price", "payment_type", "payment_status", "sales_channel", "sales_agent_id", "notes",
               "created_at", "updated_at"]


def _norm_ts(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mixed_batch_matches_sequential_application(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    base = {r["id"]: r.asDict() for r in t.sales.collect()}
    reqs = [r.asDict() for r in t.sale_requests.collect()]

    def ids(df):
        return {r[0] for r in df.select("id").collect()}

    high_water = t.sale_records.agg(F.max("id")).first()[0]
    want_rows, want_status = bruteforce.apply_batch(
        base, reqs, ids(t.customers), ids(t.products), ids(t.sales_agents), high_water, NOW.replace(tzinfo=None))
    change = sales.apply_sale_requests(t, t.sale_requests, NOW)
    got_status = {r.seq: r.status for r in change.outcomes.collect()}
    assert got_status == want_status
    got_rows = {r.id: r.asDict() for r in change.rows.collect()}
    assert set(got_rows) == set(want_rows)
    for sid, want in want_rows.items():
        got = got_rows[sid]
        for k in SALE_FIELDS + ["present"]:
            assert _norm_ts(got[k]) == _norm_ts(want[k]), (sid, k, got[k], want[k])
    table = change.tables["sales"]
    present = {s for s, r in want_rows.items() if r["present"]}
    gone = {s for s, r in want_rows.items() if not r["present"]}
    table_ids = {r[0] for r in table.select("id").collect()}
    assert present <= table_ids and not (gone & table_ids)
    assert table.count() == len(table_ids)


def test_single_action_operators_agree_with_sequential_rules(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    rec = sales.record_sales(t, t.sale_requests, NOW)
    mixed = {r.seq: (r.status, r.id) for r in sales.apply_sale_requests(t, t.sale_requests, NOW).outcomes.collect()}
    for r in rec.outcomes.collect():
        assert (r.status, r.id) == mixed[r.seq]
    deleted = sales.delete_sales(t, t.sale_requests)
    again = Tables(spark, t.data_dir)
    again.__dict__["sales"] = deleted.tables["sales"]
    twice = sales.delete_sales(again, t.sale_requests).tables["sales"]
    assert sorted(r.id for r in twice.collect()) == sorted(r.id for r in deleted.tables["sales"].collect())


def _batch(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


@pytest.fixture(scope="module")
def tiny(spark):
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="maint-"))
    return Tables(spark, folder)


def test_amend_recomputes_all_amounts(spark, tiny):
    # Sale 3 amended to quantity 4 at rate 10; a later invalid amendment is ignored.
    base = dict(action="amend", sale_id="3", customer_id="5", product_id="7", price_per_unit="3.30",
                tax_rate="10", payment_type="cash", payment_status="paid", sales_channel="whatsapp",
                sales_agent_id="3", submitted_at=NOW)
    batch = _batch(spark, "sale_requests", [dict(base, seq=1, quantity="4"), dict(base, seq=2, quantity="0"),
                                            dict(base, seq=3, sale_id="404", quantity="1")])
    change = sales.amend_sales(tiny, batch, NOW)
    row = change.rows.collect()[0]
    assert (row.id, row.subtotal, row.tax_amount, row.total_price) == (3, D("13.20"), D("1.32"), D("14.52"))
    assert {r.seq: r.status for r in change.outcomes.collect()} == {1: "applied", 2: "invalid", 3: "not_found"}


def test_customer_rules_and_blocked_delete(spark, tiny):
    ok = dict(action="add", full_name=" New Person ", customer_type="b2b", business_name="Shop", contact="0311",
              province_id="1", city_id="12", town_id="122", submitted_at=NOW)
    batch = _batch(spark, "customer_requests", [
        dict(ok, seq=1),
        dict(ok, seq=2, business_name="  "),                  # B2B needs a business name
        dict(ok, seq=3, city_id="21", town_id="211"),        # city 21 lies in province 2
        dict(ok, seq=4, customer_type="B2C", business_name="ignored"),
        dict(ok, seq=7, customer_type="B2C", business_name="x" * 101),
        dict(ok, seq=8, customer_type="B2C", business_name="x" * 100),
        dict(action="delete", seq=5, customer_id="1", submitted_at=NOW),   # has sales
        dict(action="delete", seq=6, customer_id="x", submitted_at=NOW),
    ])
    added = customers.add_customers(tiny, batch, NOW)
    got = {r.seq: (r.status, r.errors, r.id) for r in added.outcomes.collect()}
    assert got[1] == ("applied", [], 9)
    assert got[2][:2] == ("invalid", ["business_name"])
    assert got[3][:2] == ("invalid", ["city_id"])
    assert got[4] == ("applied", [], 12)
    assert got[7][:2] == ("invalid", ["business_name"]) and got[8][0] == "applied"
    stored = {r.id: r for r in added.rows.collect()}
    assert stored[9].full_name == "New Person" and stored[9].customer_type == "B2B"
    assert stored[12].business_name is None
    deleted = {r.seq: r.status for r in customers.delete_customers(tiny, batch).outcomes.collect()}
    assert deleted == {5: "blocked", 6: "invalid"}


def test_agent_patch_onboard_and_assign(spark, tiny):
    batch = _batch(spark, "agent_requests", [
        dict(seq=1, action="patch", agent_id="3", commission_rate="0", submitted_at=NOW),
        dict(seq=2, action="patch", agent_id="3", is_active="false", submitted_at=NOW),
        dict(seq=3, action="patch", agent_id="3", agent_type="nope", submitted_at=NOW),
        # Made-up onboarding forms: one address twice in different case, one already taken.
        dict(seq=4, action="onboard", name="New Agent", email="New.Agent@Example.test ", phone="0312",
             access_level="Custom", agent_type="b2c", granted=["sales_view", "reports_add"], submitted_at=NOW),
        dict(seq=5, action="onboard", name="Same Agent", email="new.agent@example.test", phone="0313",
             access_level="full", agent_type="B2C", submitted_at=NOW),
        dict(seq=6, action="onboard", name="Taken", email="field.agent@example.test", phone="0314",
             access_level="view", agent_type="B2B", submitted_at=NOW),
        dict(seq=7, action="assign", user_id="5", agent_type="B2B", submitted_at=NOW),
        dict(seq=8, action="assign", user_id="5", agent_type="B2C", submitted_at=NOW),
        dict(seq=9, action="assign", user_id="9", agent_type="B2B", submitted_at=NOW),
    ])
    patched = agents.patch_agents(tiny, batch, NOW).rows.collect()[0]
    assert (patched.agent_type, patched.commission_rate, patched.is_active) == ("Both", D("0.00"), False)
    onboard = {r.seq: r for r in agents.onboard_agents(tiny, batch, NOW).outcomes.collect()}
    assert [onboard[s].status for s in (4, 5, 6)] == ["applied", "conflict", "conflict"]
    assert onboard[4].permissions.startswith('{"dashboard":{"view":false')
    assert '"sales":{"view":true,"add":false' in onboard[4].permissions
    assigned = {r.seq: r.status for r in agents.assign_agents(tiny, batch, NOW).outcomes.collect()}
    assert assigned == {7: "applied", 8: "conflict", 9: "conflict"}


def test_reseed_is_idempotent(spark, data_root):
    cities = Tables(spark, os.path.join(data_root, "sf0.01")).cities
    once = reseed_cities(cities, cities)
    twice = reseed_cities(once, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = once.select("province_id", F.lower("name")).distinct().count()
    assert keys == once.count()


def test_sale_form_problems_name_each_failure(spark, tiny):
    ok = dict(action="add", customer_id="1", product_id="2", quantity="3", price_per_unit="9.90", tax_rate="7.5",
              payment_type="cash", payment_status="paid", sales_channel="phone", sales_agent_id="3",
              submitted_at=NOW)
    # Made-up forms, one per kind of problem.
    batch = _batch(spark, "sale_requests", [
        dict(ok, seq=1),
        dict(ok, seq=2, customer_id="  ", quantity="0", payment_type="deposit"),
        dict(ok, seq=3, product_id="99", price_per_unit="12kg", tax_rate="x"),
        dict(ok, seq=4, sales_agent_id="-1", quantity="-2", sales_channel=None, tax_rate=" "),
        dict(ok, seq=5, action="amend", customer_id=None),
    ])
    got = {(r.seq, r.field): r.problem for r in sales.sale_form_problems(tiny, batch).collect()}
    assert got == {
        (2, "customer_id"): "missing", (2, "quantity"): "zero", (2, "payment_type"): "domain",
        (3, "product_id"): "unknown", (3, "price_per_unit"): "unparseable", (3, "tax_rate"): "unparseable",
        (4, "sales_agent_id"): "unparseable", (4, "sales_channel"): "missing",
    }
