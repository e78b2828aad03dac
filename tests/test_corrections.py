"""Sales posted twice, and places loaded twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millstone.plans import corrections
from millstone.schema import SCHEMAS
from millstone.sources import sinks
from millstone.sources.versions import StoredTables, latest
from tests import fixtures
from tests.compare import assert_same, duck, duck_rows, spark_rows


def test_of_forms_posted_again_within_seconds_the_first_stays(spark):
    form = dict(action="add", customer_id="2", product_id="2", quantity="3", price_per_unit="12", payment_type="cash",
                payment_status="paid", sales_channel="phone", sales_agent_id="3")
    # Made-up forms: (seconds, changes).  Runs of repeats may last longer than ten seconds.
    posts = [(0, {}), (9, dict(price_per_unit=" 12.00 ", payment_type="Cash", notes=" ")), (19, {}), (30, {}), (30, {}), (31, dict(notes="again")),
             (32, dict(quantity="0")), (41, {}), (41, dict(quantity="4")), (5, dict(quantity="4", tax_rate="0"))]
    now = dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc)
    columns = SCHEMAS["sale_requests"].fieldNames()
    rows = [tuple((form | changes | {"seq": i, "submitted_at": now + dt.timedelta(seconds=s)}).get(c) for c in columns)
            for i, (s, changes) in enumerate(posts, 1)]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="posts-") + "/data", fixtures.sale_rows(copies=(2,)), sale_requests=rows)
    for _ in range(2):
        found = corrections.undo_double_posts(spark, folder)
        assert sorted((r.seq, r.first_seq) for r in found.collect()) == [(2, 1), (3, 1), (5, 4)]
        sales = StoredTables(spark, folder, latest(spark, corrections.double_posts_job(spark, folder))).sales
        assert sorted(r.id for r in sales.collect()) == [*range(1, 8), *(7 + i for i in (1, 4, 6, 8, 9, 10))]
    assert found.agg(F.sum("total_price")).first()[0] == 3 * 36


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_locations_match_reference_sql_and_stay(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = corrections.repair_locations(spark, data_dir)
    assert_same(spark_rows(found), duck_rows(duck(data_dir), corrections.REPAIR_LOCATIONS_SQL))
    repaired = sinks.latest_committed(spark, "repair_locations")
    spark.read.parquet(f"{data_dir}/provinces.parquet").write.parquet(f"{repaired}/provinces.parquet")
    assert corrections.repair_locations(spark, repaired).where("changed").count() == 0


def test_places_loaded_twice_become_one(spark):
    t0 = fixtures.T0
    cities = [(5, 1, "Aldon", t0), (2, 1, "ALDON", t0), (3, 2, "Aldon", t0), (9, 77, "Lost", t0)]
    towns = [(10, 5, "Mill", t0), (11, 2, "mill", t0), (12, 3, "Mill", t0), (13, 88, "Nowhere", t0)]

    def customer(i, *location):
        return (i, "Someone", "B2C", None, "1", None, None, None, *location, t0, t0)

    customers = [customer(1, 2, 3, 11), customer(2, None, 5, None), customer(3, 3, 404, 13), customer(4, 1, 9, 404), customer(5, 404, None, None)]
    folder = fixtures.write_model(spark, tempfile.mkdtemp(prefix="places-") + "/data", cities=cities, towns=towns, customers=customers)
    found = sorted(tuple(r) for r in corrections.repair_locations(spark, folder).collect())
    assert found == [(1, 1, 2, 10, True), (2, 1, 2, None, True), (3, 3, None, 13, True), (4, 1, 9, None, True), (5, None, None, None, True)]
