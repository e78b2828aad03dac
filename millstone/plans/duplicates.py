"""Merging the records of people who were registered more than once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators.maintenance.duplicates import master_ids, moved_sales
from millstone.plans.daily import changed_sales, first_version
from millstone.schema import REFERENCE_TABLES
from millstone.sources import sinks
from millstone.sources.versions import WHOLE, StoredTables, commit, fingerprint, latest

STEP = "merge"


def merge_customers(t: StoredTables, run: str) -> tuple[dict[str, dict[str, list[str]]], DataFrame]:
    """Write the masters' records, the months whose sales move, and the result under ``run``.

    Returns the written parts by table, and for each customer ``id``, ``master_id`` and ``sales_moved``.
    """
    sinks.write_parquet(master_ids(t.customers), f"{run}/masters")
    masters = t.spark.read.schema("id bigint, master_id bigint").parquet(f"{run}/masters")
    sinks.write_parquet(moved_sales(t, masters), f"{run}/moved")
    moved = t.spark.read.parquet(f"{run}/moved")
    counts = moved.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("sales_moved"))
    result = masters.join(counts, "id", "left").select("id", "master_id", F.coalesce("sales_moved", F.lit(0)).cast("bigint").alias("sales_moved"))

    sinks.write_parquet(t.customers.join(masters.where("id = master_id"), "id", "left_semi").select(*t.customers.columns), f"{run}/customers")
    rows = moved.withColumn("customer_id", F.col("master_id")).withColumn("present", F.lit(True))
    return {"customers": {WHOLE: [f"{run}/customers"]}, "sales": changed_sales(t, rows, f"{run}/sales")}, result


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one record for each person and move the sales of the others to it; one row per customer.

    A merge that an earlier run finished is not run again.
    """
    job = f"merged_customers/{fingerprint(spark, data_dir, ('sale_records', *REFERENCE_TABLES))}"
    version = latest(spark, job)
    if not version.highest:
        version = first_version(spark, data_dir, job)
    if STEP not in version.steps:
        run = sinks.new_run(spark, job)
        parts, result = merge_customers(StoredTables(spark, data_dir, version), run)
        sinks.write_parquet(result, f"{run}/result")
        version = commit(spark, run, version.after(replace(version, parts=parts)).with_step(STEP, f"{run}/result"))
    return spark.read.schema("id bigint, master_id bigint, sales_moved bigint").parquet(version.steps[STEP])
