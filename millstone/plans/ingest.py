"""Ingestion, export and streaming jobs over a data folder."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from millstone.operators.export import sales_export_rows
from millstone.operators.filters import SalesFilter
from millstone.plans.defaults import FIRST_HALF_2024
from millstone.sources import sinks
from millstone.sources.ingest import (
    check_sale_references, reference_and_batch_tables, split_checked_sales, table_counts,
)
from millstone.sources.tables import Tables, table_path
from millstone.streaming import daily_sales


def ingest_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the sales extract: write quarantined lines with their missing
    references and the curated sales partitioned by sale_month, commit the
    run, and return the curated sales as read back."""
    checked = check_sale_references(Tables(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        curated, quarantined = split_checked_sales(checked)
        run = sinks.new_run(spark, "ingest_sales_extract")
        sinks.write_parquet(quarantined, f"{run}/quarantine")
        # Rebalance by month: adaptive execution splits large months and merges
        # small ones, so each task writes a few well-sized files instead of one
        # small file per month.
        sinks.write_parquet(curated.hint("rebalance", "sale_month"), f"{run}/sales", partition_by=["sale_month"])
        sinks.commit(spark, run)
    finally:
        checked.unpersist()
    return spark.read.schema(curated.schema).parquet(f"{run}/sales")


def ingest_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every reference and request table unchanged into a new run and
    return per-table row and distinct-id counts of what was written."""
    tables = reference_and_batch_tables(spark, data_dir)
    run = sinks.new_run(spark, "ingest_reference_tables")
    for name, df in tables.items():
        sinks.write_parquet(df, f"{run}/{name}")
    sinks.commit(spark, run)
    written = {name: spark.read.schema(df.schema).parquet(f"{run}/{name}") for name, df in tables.items()}
    return table_counts(spark, written)


def export_sales(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Write the filtered sales export as CSV with display headers (written
    by the executors, never gathered on the driver) and return it as read back."""
    rows = sales_export_rows(Tables(spark, data_dir), f)
    run = sinks.new_run(spark, "export_sales")
    sinks.write_csv(rows, f"{run}/export")
    sinks.commit(spark, run)
    return sinks.read_csv(spark, f"{run}/export", rows.schema)


def live_daily_sales(spark: SparkSession, data_dir: str, lateness: str = "30 days") -> DataFrame:
    """Run the daily totals stream over the folder's sales extract until it
    has consumed every available file, then return the current totals.

    Progress and state live under a checkpoint kept per source folder, so
    running again resumes where the last run stopped.  When a file already
    consumed has been replaced, the totals are built anew.
    """
    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    files = daily_sales.source_files(spark, table_path(data_dir, "sale_records"))
    base = daily_sales.generation_for(spark, files, f"{sinks.job_root(spark, 'live_daily_sales')}/source-{key}")
    stream = daily_sales.table_stream(spark, data_dir, "sale_records", files)
    query = daily_sales.start_daily_totals(stream, f"{base}/updates", f"{base}/checkpoint", lateness)
    query.awaitTermination()
    return daily_sales.latest_totals(spark, f"{base}/updates")


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
INGEST_SALES_EXTRACT_SQL = """
SELECT s.*, CAST(date_trunc('month', timezone('UTC', s.created_at)) AS DATE) AS sale_month
FROM (SELECT DISTINCT * FROM sale_records) s
WHERE s.customer_id IN (SELECT id FROM customers) AND s.product_id IN (SELECT id FROM products)
  AND s.sales_agent_id IN (SELECT id FROM sales_agents)"""

INGEST_REFERENCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT {first}) AS distinct_ids FROM {name}"
    for name, first in (("provinces", "id"), ("cities", "id"), ("towns", "id"), ("users", "id"),
                        ("sales_agents", "id"), ("products", "id"), ("customers", "id"),
                        ("sale_requests", "seq"), ("customer_requests", "seq"), ("product_requests", "seq"),
                        ("agent_requests", "seq")))

LIVE_DAILY_SALES_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sales_channel, COUNT(*) AS orders,
       CAST(SUM(total_price) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM sale_records) GROUP BY 1, 2"""
