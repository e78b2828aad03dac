"""Jobs that put right what was entered or loaded twice or doesn't fit together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators.maintenance.common import new_ids, ts
from millstone.operators.maintenance.double_posts import new_sales
from millstone.operators.maintenance.locations import LOCATION, merged_places, settled_customers
from millstone.plans.daily import first_version, with_month
from millstone.plans.defaults import BATCH_TIME
from millstone.plans.maintenance import checkpointed
from millstone.sources import sinks
from millstone.sources.tables import Tables
from millstone.sources.versions import StoredTables, commit, fingerprint, latest, write_parts

BATCH = "sale_requests"
TAKEN_BACK = "seq bigint, first_seq bigint, total_price decimal(12,2)"


def double_posts_job(spark: SparkSession, data_dir: str) -> str:
    """Where the sales without repeats are kept."""
    return f"double_posts/{fingerprint(spark, data_dir, ('sale_records', 'customers', 'products', 'sales_agents', BATCH))}"


def undo_double_posts(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Record the batch's new sales without those posted again within seconds; returns these repeats.

    The new sales join the stored ones as further files.  A batch that an earlier run finished is not
    recorded again.
    """
    job = double_posts_job(spark, data_dir)
    version = latest(spark, job)
    if not version.highest:
        version = first_version(spark, data_dir, job)
    if BATCH not in version.steps:
        t, run = StoredTables(spark, data_dir, version), sinks.new_run(spark, job)
        forms = checkpointed(new_sales(t, t.sale_requests))
        sinks.write_parquet(forms.where("first_seq is not null").select("seq", "first_seq", "total_price"), f"{run}/taken_back")
        created = forms.where("first_seq is null").withColumns(
            {"id": new_ids(version.highest["sales"]), "created_at": ts(now), "updated_at": ts(now)})
        stored = version.parts.get("sales", {})
        for month, folders in write_parts(with_month(created), "sale_month", f"{run}/sales").items():
            version = version.with_parts("sales", {month: stored.get(month, []) + folders})
        version = commit(spark, run, version.with_step(BATCH, f"{run}/taken_back"))
    return spark.read.schema(TAKEN_BACK).parquet(version.steps[BATCH])


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cities and towns with one row for each place, and customers with settled locations.

    Returns every customer's location and whether it changed.
    """
    t = Tables(spark, data_dir)
    cities, towns = merged_places(t)
    run = sinks.new_run(spark, "repair_locations")
    for name, places in (("cities", cities), ("towns", towns)):
        sinks.write_parquet(places.where("id = master_id").drop("master_id"), f"{run}/{name}.parquet")
    settled = settled_customers(t, cities, towns)
    # Written once, with the mark; readers of the customers table pass over that column.
    sinks.write_parquet(settled, f"{run}/customers.parquet")
    sinks.commit(spark, run)
    return spark.read.schema(settled.schema).parquet(f"{run}/customers.parquet").select("id", *LOCATION, "changed")


# The same result written as DuckDB SQL over the raw tables: an independent check used by the tests.
REPAIR_LOCATIONS_SQL = """
WITH c AS (SELECT id, province_id, min(id) OVER (PARTITION BY province_id, lower(name)) AS master FROM cities),
t AS (SELECT w.id, coalesce(c.master, w.city_id) AS city, c.id IS NOT NULL AS known,
             min(w.id) OVER (PARTITION BY coalesce(c.master, w.city_id), lower(w.name)) AS master
      FROM towns w LEFT JOIN c ON c.id = w.city_id),
placed AS (SELECT u.id, u.province_id, u.city_id, u.town_id, t.master AS town,
                  CASE WHEN t.known THEN t.city ELSE (SELECT master FROM c WHERE c.id = u.city_id) END AS city
           FROM customers u LEFT JOIN t ON t.id = u.town_id),
settled AS (SELECT p.*, coalesce((SELECT c.province_id FROM c WHERE c.id = p.city AND c.province_id IN (SELECT id FROM provinces)),
                                 (SELECT v.id FROM provinces v WHERE v.id = p.province_id)) AS province FROM placed p)
SELECT id, province, city, town, province IS DISTINCT FROM province_id OR city IS DISTINCT FROM city_id OR town IS DISTINCT FROM town_id
FROM settled"""
