"""Published customer profiles that follow the sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators.keys import checked_broadcast
from millstone.operators.listings import customer_profiles
from millstone.plans.daily import applied, first_version
from millstone.plans.defaults import BATCH_TIME
from millstone.schema import REFERENCE_TABLES, SALES
from millstone.sources import sinks
from millstone.sources.tables import Tables
from millstone.sources.versions import CHANGES, PART, StoredTables, Version, commit, fingerprint, latest, write_parts

CUSTOMERS_PER_PART = 50_000
BATCH = "sale_requests"


def with_part(profiles: DataFrame) -> DataFrame:
    """Profiles with the part that holds them: neighbouring customer ids share one."""
    return profiles.withColumn(PART, F.floor(F.col("id") / CUSTOMERS_PER_PART))


def publish(spark: SparkSession, data_dir: str, version: Version, job: str) -> Version:
    """Build and store the profiles of all customers."""
    run = sinks.new_run(spark, job)
    profiles = customer_profiles(StoredTables(spark, data_dir, version))
    return commit(spark, run, version.with_parts("profiles", write_parts(with_part(profiles), PART, f"{run}/profiles")))


def touched_customers(before: StoredTables, changes: DataFrame) -> DataFrame:
    """``id`` of each customer whom one of the changed sales names before or after the ``changes``."""
    changed = checked_broadcast(changes.where("replaces").select("id"))
    old = before.sales.join(changed, "id", "left_semi").select("customer_id")
    return old.unionByName(changes.where("present").select("customer_id")).select(F.col("customer_id").alias("id")).distinct()


def refresh(spark: SparkSession, data_dir: str, version: Version, touched: DataFrame, run: str) -> Version:
    """Write the profiles of the ``touched`` customers under ``run``; they replace the stored ones, and all others stay."""
    t = StoredTables(spark, data_dir, version)
    built = with_part(customer_profiles(t, touched)).withColumn("present", F.lit(True))
    return version.with_parts("profiles", t.write_changes("profiles", built, PART, f"{run}/profiles"))


def refresh_customer_profiles(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Apply the batch of sale requests and rebuild the profiles of the customers it touched.

    Returns these profiles.  A batch that an earlier run finished is not applied again.
    """
    job = f"profiles/{fingerprint(spark, data_dir, ('sale_records', BATCH, *REFERENCE_TABLES))}"
    version = latest(spark, job)
    if "profiles" not in version.parts:
        version = publish(spark, data_dir, first_version(spark, data_dir, job), job)
    before = StoredTables(spark, data_dir, version)
    if BATCH not in version.steps:
        run = sinks.new_run(spark, job)
        changes, _ = applied(before, BATCH, before.sale_requests, run, now)
        changed = [folders[0] for folders in changes.parts.get("sales", {}).values()]
        touched = touched_customers(before, before.newest_changes(changed, SALES)) if changed else spark.createDataFrame([], "id bigint")
        sinks.write_parquet(touched, f"{run}/touched")
        version = refresh(spark, data_dir, version.after(changes), spark.read.schema("id bigint").parquet(f"{run}/touched"), run)
        version = commit(spark, run, version.with_step(BATCH, f"{run}/profiles{CHANGES}"))
    schema = customer_profiles(Tables(spark, data_dir)).schema
    return spark.read.schema(schema).parquet(version.steps[BATCH]).select(*schema.fieldNames())
