"""Jobs that change the stored tables step by step: each builds on what the last one left."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.calendar import day_range, utc_date, utc_month_start
from millstone.operators.keys import collapse_rare_copies
from millstone.operators.maintenance.agents import apply_agent_requests
from millstone.operators.maintenance.common import merge
from millstone.operators.maintenance.customers import apply_customer_requests
from millstone.operators.maintenance.products import apply_product_requests
from millstone.operators.maintenance.sales import apply_sale_requests
from millstone.plans.defaults import BATCH_TIME
from millstone.plans.maintenance import checkpointed
from millstone.schema import REFERENCE_TABLES, REQUEST_TABLES, SALES
from millstone.sources import sinks
from millstone.sources.tables import Tables
from millstone.sources.versions import (
    WHOLE, StoredTables, Version, commit, fingerprint, latest, write_parts,
)

# In the order in which a day handles them.
APPLY = {
    "product_requests": ("products", apply_product_requests),
    "customer_requests": ("customers", apply_customer_requests),
    "agent_requests": ("sales_agents", apply_agent_requests),
    "sale_requests": ("sales", apply_sale_requests),
}
OUTCOME = "request_table string, seq bigint, day date, action string, status string, id bigint"


def with_month(sales: DataFrame) -> DataFrame:
    """The stored columns of sales and ``sale_month``."""
    return sales.select(*SALES.fieldNames(), utc_month_start("created_at").alias("sale_month"))


def first_version(spark: SparkSession, data_dir: str, job: str) -> Version:
    """Sales by month, from the extract, and the highest id of each table."""
    t = Tables(spark, data_dir)
    run = sinks.new_run(spark, job)
    version = Version().with_parts("sales", write_parts(with_month(collapse_rare_copies(t.sale_records)), "sale_month", f"{run}/sales"))
    tables = {"sales": StoredTables(spark, data_dir, version).sales} | {
        name: getattr(t, name) for name in ("products", "customers", "sales_agents", "users")}
    highest = [rows.agg(F.lit(name).alias("name"), F.coalesce(F.max("id"), F.lit(0)).alias("id")) for name, rows in tables.items()]
    found = {r.name: r.id for r in reduce(DataFrame.unionByName, highest).collect()}
    return commit(spark, run, replace(version, highest=found, nameable=found))


def changed_sales(t: StoredTables, rows: DataFrame, path: str) -> dict[str, list[str]]:
    """Write the changed sales by month, and only these; all older folders stay."""
    month = utc_month_start("created_at").alias("sale_month")
    return t.write_changes("sales", rows.select(*SALES.fieldNames(), "present", month), "sale_month", path)


def applied(t: StoredTables, table: str, batch: DataFrame, run: str, now: dt.datetime) -> tuple[Version, DataFrame]:
    """Apply one table's requests and write what they change under ``run``.

    Returns a version that holds only the changes, and the outcomes.
    """
    name, apply = APPLY[table]
    change = apply(t, batch, now, checkpointed)
    version = Version()
    for changed, rows in {name: change.rows, **change.extra}.items():
        count, newest = rows.agg(F.count("*"), F.max("id")).first()
        if not count:
            continue
        path = f"{run}/{changed}"
        if changed == "sales":
            parts = changed_sales(t, rows, path)
        else:
            sinks.write_parquet(merge(getattr(t, changed), rows).hint("rebalance"), path)
            parts = {WHOLE: [path]}
        version = replace(version, parts=version.parts | {changed: parts}, highest=version.highest | {changed: newest})
    return version, change.outcomes


def run_day(spark: SparkSession, data_dir: str, version: Version, day: dt.date, job: str, now: dt.datetime) -> Version:
    """Apply the requests submitted on one UTC day, product, customer, agent, then sale requests.

    The day's tables and outcomes are committed together.  A finished day changes nothing.
    """
    if str(day) in version.steps:
        return version
    run = sinks.new_run(spark, job)
    requests = Tables(spark, data_dir)
    outcomes = []

    def turn(tables: list[str]) -> None:
        nonlocal version
        t = StoredTables(spark, data_dir, version)
        batches = [getattr(requests, table).where(day_range("submitted_at", day, day)) for table in tables]
        with ThreadPoolExecutor() as threads:
            found = list(threads.map(lambda table, batch: applied(t, table, batch, run, now), tables, batches))
        for table, (changes, results) in zip(tables, found, strict=True):
            version = version.after(changes)
            done = F.when(F.col("status") == "applied", F.col("id")).alias("id")
            outcomes.append(results.select(F.lit(table).alias("request_table"), "seq", F.lit(day).alias("day"), "action", "status", done))

    # Product, customer and agent requests don't see each other's tables, so they run side by side.
    *independent, last = APPLY
    turn(independent)
    turn([last])
    sinks.write_parquet(reduce(DataFrame.unionByName, outcomes).hint("rebalance"), f"{run}/outcomes")
    return commit(spark, run, version.with_step(str(day), f"{run}/outcomes"))


def daily_job(spark: SparkSession, data_dir: str) -> str:
    """Where the versions of a data folder's request days are kept."""
    return f"daily_requests/{fingerprint(spark, data_dir, ('sale_records', *REFERENCE_TABLES, *REQUEST_TABLES))}"


def run_daily_requests(spark: SparkSession, data_dir: str, now: dt.datetime = BATCH_TIME) -> DataFrame:
    """Run all request batches as daily ones, each on the tables that the day before left.

    Returns one outcome per request.  The tables as they stand afterwards are
    :func:`current_tables`.  Days that an earlier run finished are not run again.
    """
    job = daily_job(spark, data_dir)
    version = latest(spark, job)
    if not version.highest:
        version = first_version(spark, data_dir, job)
    t = Tables(spark, data_dir)
    submitted = [getattr(t, table).select(utc_date("submitted_at").alias("day")) for table in APPLY]
    days = sorted(r.day for r in reduce(DataFrame.unionByName, submitted).distinct().collect())
    for day in days:
        version = run_day(spark, data_dir, version, day, job, now)
    results = list(version.steps.values())
    return spark.read.schema(OUTCOME).parquet(*results) if results else spark.createDataFrame([], OUTCOME)


def current_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    """The sales model after the request days that have run; every listing and report takes it."""
    return StoredTables(spark, data_dir, latest(spark, daily_job(spark, data_dir)))
