"""Curating raw extracts into clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.calendar import utc_month_start
from millstone.operators.keys import with_reference_flags
from millstone.schema import REFERENCE_TABLES, REQUEST_TABLES, SALE_RECORDS
from millstone.sources.tables import Tables, collapse_deliveries

CURATED_COLUMNS = [f.name for f in SALE_RECORDS.fields]


def check_sale_references(t: Tables) -> DataFrame:
    """One row per sale id (repeated deliveries collapsed) with
    ``missing_references``: the names of its customer, product or agent
    references that match no row (empty when all exist)."""
    refs = {"customer_id": t.customers, "product_id": t.products, "sales_agent_id": t.sales_agents}
    sales = with_reference_flags(collapse_deliveries(t.sale_records), refs, keys_from=t.sale_records)
    missing = F.array_compact(F.array(*[F.when(~F.col(f"{key}_ok"), F.lit(key)) for key in refs]))
    return sales.withColumn("missing_references", missing)


def split_checked_sales(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated sales (stored values plus ``sale_month``, the first day of the
    UTC month) and quarantined lines (with their missing references)."""
    curated = (checked.where(F.size("missing_references") == 0)
               .select(*CURATED_COLUMNS, utc_month_start("created_at").alias("sale_month")))
    quarantined = checked.where(F.size("missing_references") > 0).select(*CURATED_COLUMNS, "missing_references")
    return curated, quarantined


def curate_sales(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Split the sales extract into curated sales and quarantined lines.

    Repeated deliveries collapse to one row per id.  A line is quarantined
    when its customer, product or agent id names no row.  Every other line
    keeps its stored values and gains ``sale_month``.
    """
    return split_checked_sales(check_sale_references(t))


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows and distinct values of the first column, one scan each,
    all in one job."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(df.columns[0]).alias("distinct_ids")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reference_and_batch_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every reference and request table scanned with its declared schema."""
    t = Tables(spark, data_dir)
    return {name: t.load(name) for name in (*REFERENCE_TABLES, *REQUEST_TABLES)}

