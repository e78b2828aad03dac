"""Jobs whose steps build on each other, on a small model."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from millstone.operators import listings
from millstone.plans import daily
from millstone.schema import SCHEMAS
from tests import fixtures

SALE = dict(action="add", customer_id="2", product_id="2", quantity="3", price_per_unit="9.90", tax_rate="0",
            payment_type="cash", payment_status="paid", sales_channel="phone", sales_agent_id="3")
# Made-up requests of two days; seq counts through each table.
REQUESTS = {
    "product_requests": [
        (1, dict(action="reprice", product_id="2", price_per_unit="5")),
        (1, dict(action="update", product_id="2", name="Spelt", price_per_unit="6", is_active="true")),
        (1, dict(action="deactivate", product_id="2")),
        (1, dict(action="add", name="New", unit="kg", weight_per_unit="1", price_per_unit="2")),
        (2, dict(action="reprice", product_id="11", price_per_unit="9")),     # the id that seq 4 created
        (2, dict(action="update", product_id="3", name="Semolina", price_per_unit="2")),
        (2, dict(action="reprice", product_id="3", price_per_unit="3")),
        (2, dict(action="raise", product_id="3")),
    ],
    "customer_requests": [
        (1, dict(action="delete", customer_id="8")),
        (1, dict(action="delete", customer_id="8")),
        (1, dict(action="update", customer_id="8", full_name="Gone", customer_type="B2C", contact="1", province_id="1", city_id="11", town_id="111")),
        (1, dict(action="delete", customer_id="1")),
        (1, dict(action="add", full_name="New", customer_type="B2C", contact="1", province_id="1", city_id="11", town_id="111")),
        (2, dict(action="update", customer_id="5", full_name="Island Chef", customer_type="B2C", contact="1", province_id="3", city_id="31", town_id="311")),
        (2, dict(action="add", full_name="Newer", customer_type="B2C", contact="1", province_id="1", city_id="11", town_id="111")),
    ],
    "agent_requests": [
        (1, dict(action="assign", user_id="5", agent_type="B2B")),
        (1, dict(action="assign", user_id="7", agent_type="B2B")),
        (1, dict(action="delete", agent_id="4")),
        (1, dict(action="assign", user_id="7", agent_type="Both")),
        (1, dict(action="patch", agent_id="4", is_active="0")),
        (1, dict(action="onboard", name="N", email="n@example.test", phone="1", access_level="full", agent_type="B2B")),
        (2, dict(action="onboard", name="N", email="N@example.test", phone="1", access_level="full", agent_type="B2B")),
        (2, dict(action="delete", agent_id="3")),
        (2, dict(action="patch", agent_id="3", commission_rate="4")),
    ],
    "sale_requests": [
        (1, SALE),
        (1, dict(SALE, customer_id="8")),                                     # deleted earlier that day
        (1, dict(action="delete", sale_id="7")),
        (1, dict(action="status", sale_id="7", payment_status="pending")),
        (2, dict(action="status", sale_id="8", payment_status="pending")),     # the id that seq 1 created
        (2, SALE),
        (2, dict(SALE, action="amend", sale_id="3", quantity="1")),
        (2, dict(SALE, customer_id="13")),                                    # a customer created on day 1
    ],
}
EXPECTED = {
    "product_requests": ["applied 2", "applied 2", "applied 2", "applied 11", "not_found", "applied 3", "applied 3", "invalid"],
    "customer_requests": ["applied 8", "not_found", "not_found", "blocked", "applied 13", "applied 5", "applied 20"],
    "agent_requests": ["applied 5", "conflict", "applied 4", "applied 8", "not_found", "applied 10", "conflict", "blocked", "applied 3"],
    "sale_requests": ["applied 8", "invalid", "applied 7", "not_found", "not_found", "applied 14", "applied 3", "invalid"],
}


def submitted(name: str) -> list[tuple]:
    columns = SCHEMAS[name].fieldNames()
    days = {d: dt.datetime(2025, 1, d, 23, 59, tzinfo=dt.timezone.utc) for d in (1, 2)}
    return [tuple((r | {"seq": i, "submitted_at": days[d]}).get(c) for c in columns) for i, (d, r) in enumerate(REQUESTS[name], 1)]


@pytest.fixture(scope="module")
def week(spark):
    user = (7, "Second", "second@example.test", "agent", "0701", "full", None, fixtures.T0, fixtures.T0)
    agent = (4, 7, "B2C", D("1"), True, fixtures.T0, fixtures.T0)
    sales = fixtures.sale_rows(copies=(3,))
    # Sale 1 lies in a month that no request touches.
    sales[0] = (*sales[0][:14], sales[0][14] - dt.timedelta(days=90), *sales[0][15:])
    folder = fixtures.write_model(
        spark, tempfile.mkdtemp(prefix="week-") + "/data", sales, users=[*fixtures.USERS, user],
        sales_agents=[*fixtures.AGENTS, agent], **{name: submitted(name) for name in REQUESTS})
    return folder, daily.run_daily_requests(spark, folder).collect()


def test_requests_are_judged_on_what_earlier_ones_left(week):
    found = {name: [] for name in REQUESTS}
    for r in sorted(week[1], key=lambda r: r.seq):
        found[r.request_table].append(r.status + (f" {r.id}" if r.id else ""))
        assert r.day.day == REQUESTS[r.request_table][r.seq - 1][0]
    assert found == EXPECTED


def test_later_jobs_read_the_tables_that_the_days_left(spark, week):
    t = daily.current_tables(spark, week[0])
    ledger = {r.id: r for r in listings.sales_ledger(t).collect()}
    assert set(ledger) == {1, 2, 3, 4, 5, 6, 8, 14}
    assert ledger[8].customer_name == "Home Baker" and ledger[3].total_price == D("9.90")
    products = {r.id: r for r in t.products.collect()}
    assert (products[2].name, products[2].price_per_unit, products[2].is_active) == ("Spelt", D("6.00"), False)
    assert products[3].price_per_unit == D("3.00") and products[11].is_active and products[11].target_customer == "Both"
    customers = {r.id: r.full_name for r in t.customers.collect()}
    assert 8 not in customers and customers[5] == "Island Chef" and customers[13] == "New"
    agents = {r.id: (r.user_id, r.commission_rate) for r in t.sales_agents.collect()}
    assert agents[3] == (9, D("4.00")) and agents[5] == (5, 0) and agents[8] == (7, 0) and 4 not in agents


def test_untouched_months_keep_their_files_and_finished_days_change_nothing(spark, week):
    folder, outcomes = week
    version = daily.current_tables(spark, folder).version
    runs = {month: paths[0].split("/")[-3] for month, paths in version.parts["sales"].items()}
    assert set(runs) == {"2023-08-01", "2023-11-01", "2025-01-01"} and runs["2023-08-01"] < runs["2023-11-01"]
    assert runs["2023-11-01"] == runs["2025-01-01"]
    again = daily.run_daily_requests(spark, folder)
    assert sorted(again.collect()) == sorted(outcomes)
    assert daily.current_tables(spark, folder).version == version


def test_days_write_only_the_sales_that_they_change(spark, week):
    folders = [path for paths in daily.current_tables(spark, week[0]).version.parts["sales"].values() for path in paths]
    first = min(path.split("/")[-3] for path in folders)
    later = spark.read.parquet(*[path for path in folders if path.split("/")[-3] != first])
    assert sorted(r.id for r in later.select("id").collect()) == [3, 7, 8, 14]
