"""Incremental loads, refreshed profiles and merged customers."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from millstone.operators import components, listings
from millstone.operators.maintenance.duplicates import master_ids
from millstone.plans import duplicates, increments, profiles
from millstone.schema import CUSTOMERS, SCHEMAS
from millstone.sources import versions
from millstone.sources.tables import Tables
from tests import fixtures
from tests.compare import assert_same, duck, duck_rows, norm, spark_rows

NOW = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)


def test_increments_equal_totals_over_the_whole_extract(spark):
    rows = fixtures.sale_rows(extra=[(8, 99, 3, "1", "1", "1", "0", "0", "1", "cash", "paid", "phone")])
    # Sales of three months, pulled in three months; two are delivered again a month later.
    moved = [(*r[:14], r[14] + dt.timedelta(days=20 * (i % 4)), r[15], r[14] + dt.timedelta(days=20 * (i % 4) + 12)) for i, r in enumerate(rows)]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="loads-") + "/data", moved + moved[1:3])
    found = increments.load_sales_increments(spark, folder)
    con = duck(folder)
    for name in ("sale_records", "customers", "products", "sales_agents"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    assert_same(spark_rows(found), duck_rows(con, increments.LOAD_SALES_INCREMENTS_SQL))
    assert found.where("restated").count() > 0

    job = f"sales_increments/{versions.fingerprint(spark, folder, ('sale_records', *increments.REFERENCES.values()))}"
    version = versions.latest(spark, job)
    t = versions.StoredTables(spark, folder, version)
    (rejected,) = t.read("quarantine", schema=increments.REJECTED).collect()
    assert (rejected.id, rejected.missing_references) == (8, ["customer_id"])
    # Loading everything once more as another step finds nothing new.
    records = increments.checked_records(Tables(spark, folder))
    again = increments.load(spark, folder, version, records.where("id != 8"), list(version.parts["sales"]), f"{folder}-again")
    assert again.parts == version.parts


def test_refreshed_profiles_equal_a_full_rebuild(spark):
    sale = dict(action="add", customer_id="2", product_id="2", quantity="3", price_per_unit="9.90", payment_type="cash",
                payment_status="paid", sales_channel="phone", sales_agent_id="3")
    # Made-up requests: a new sale, one that moves to another customer, one that moves and is deleted.
    requests = [sale, dict(sale, action="amend", sale_id="3", customer_id="8"), dict(sale, action="amend", sale_id="5", customer_id="1"),
                dict(action="delete", sale_id="5"), dict(action="delete", sale_id="404")]
    columns = SCHEMAS["sale_requests"].fieldNames()
    rows = [tuple(({"seq": i, "submitted_at": NOW} | r).get(c) for c in columns) for i, r in enumerate(requests, 1)]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="profiles-") + "/data", fixtures.sale_rows(copies=(2,)), sale_requests=rows)
    found = profiles.refresh_customer_profiles(spark, folder)
    assert {r.id for r in found.collect()} == {2, 3, 5, 8}

    job = f"profiles/{versions.fingerprint(spark, folder, ('sale_records', profiles.BATCH, *profiles.REFERENCE_TABLES))}"
    t = versions.StoredTables(spark, folder, versions.latest(spark, job))
    rebuilt = listings.customer_profiles(t)
    by_id = {r.id: norm(r) for r in rebuilt.collect()}
    assert {r.id: norm(r) for r in found.collect()} == {i: by_id[i] for i in (2, 3, 5, 8)}
    assert {r.id: norm(r) for r in t.read("profiles", schema=rebuilt.schema).collect()} == by_id
    # Only these profiles were written again.
    assert {r.id for r in spark.read.parquet(t.version.parts["profiles"]["0"][0]).select("id").collect()} == {2, 3, 5, 8}


def test_people_registered_twice_share_the_lowest_id(spark):
    def person(i, name, contact="-", whatsapp=None, email=None):
        return (i, name, "B2C", None, contact, whatsapp, email, None, None, None, None, fixtures.T0, fixtures.T0)

    # Made-up people; 3 and 1 are linked through 2 alone.
    people = [
        person(3, "Zoé  Müller", "0300-1", None, "Z@example.test "), person(2, " zoé müller", "x", "+92 (300) 2", "z@example.test"),
        person(1, "ZOÉ MÜLLER", " 03002"), person(4, "Zoe Muller", "03002"), person(5, "Zoé Müller", "", "", " "),
        person(6, "Ann", "0700"), person(7, "Ann", "1", "0700"), person(8, "Bob", "0700"), person(9, " ", "0700"), person(10, "", "0700"),
    ]
    customers = spark.createDataFrame(people, CUSTOMERS)
    found = {r.id: r.master_id for r in master_ids(customers).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}

    sales = [(*r[:1], {1: 2, 2: 7, 3: 3, 5: 1}[r[1]], *r[2:]) for r in fixtures.sale_rows(copies=(1, 3))]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="merge-") + "/data", sales, customers=people)
    merged = {r.id: (r.master_id, r.sales_moved) for r in duplicates.merge_duplicate_customers(spark, folder).collect()}
    assert merged == {i: (m, {2: 2, 3: 2, 7: 2}.get(i, 0)) for i, m in found.items()}
    job = f"merged_customers/{versions.fingerprint(spark, folder, ('sale_records', *duplicates.REFERENCE_TABLES))}"
    t = versions.StoredTables(spark, folder, versions.latest(spark, job))
    assert sorted(r.customer_id for r in t.sales.collect()) == [1, 1, 1, 1, 1, 6, 6]
    assert t.sales.agg(F.sum("total_price")).first()[0] == sum(D(s[8]) for s in fixtures.SALES)
    assert {r.id: r.master_id for r in master_ids(t.customers).collect()} == {i: i for i in (1, 4, 5, 6, 8, 9, 10)}


def test_components_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 9)
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(7, 7)], "a bigint, b bigint")
    assert {r.component for r in components.components(edges).collect()} == {0}
