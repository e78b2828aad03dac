"""Loading the sales extract month by month into the stored sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstone.functions.calendar import day_range, month_bounds, utc_month_start
from millstone.operators.aggregates import REVENUE
from millstone.operators.keys import with_reference_flags
from millstone.schema import SALES
from millstone.sources import sinks
from millstone.sources.tables import Tables
from millstone.sources.versions import StoredTables, Version, commit, fingerprint, latest, write_parts

REFERENCES = {"customer_id": "customers", "product_id": "products", "sales_agent_id": "sales_agents"}
QUARANTINE = "quarantine"
LOADED = T.StructType([*SALES.fields, T.StructField("load_month", T.DateType())])
REJECTED = T.StructType([*LOADED.fields, T.StructField("missing_references", T.ArrayType(T.StringType()))])


def checked_records(t: Tables) -> DataFrame:
    """The extract with each row's months of delivery and sale, and the names of its missing references."""
    rows = with_reference_flags(t.sale_records, {key: getattr(t, table) for key, table in REFERENCES.items()})
    missing = F.array_compact(F.array(*[F.when(~F.col(f"{key}_ok"), F.lit(key)) for key in REFERENCES]))
    return rows.select(
        *SALES.fieldNames(), "extracted_at", utc_month_start("extracted_at").alias("load_month"),
        utc_month_start("created_at").cast("string").alias("sale_month"), missing.alias("missing_references"))


def load(spark: SparkSession, data_dir: str, version: Version, delivery: DataFrame, months: list[str], run: str) -> Version:
    """Add the new sales of one ``delivery`` to the stored sales of the ``months`` that it touches.

    A sale that is stored already, or delivered repeatedly, is added once.  Months gain a
    folder and keep the ones they have.  Rows without a customer, product or agent go to the quarantine.
    """
    stored = StoredTables(spark, data_dir, version).read("sales", months, SALES).select("id")
    new = delivery.dropDuplicates(["id"]).join(stored, "id", "left_anti")
    part = F.when(F.size("missing_references") > 0, F.lit(QUARANTINE)).otherwise(F.col("sale_month"))
    written = write_parts(new.select(*REJECTED.fieldNames(), part.alias("part")), "part", f"{run}/sales")
    for month, folders in written.items():
        table, name = ("quarantine", run) if month == QUARANTINE else ("sales", month)
        version = version.with_parts(table, {name: version.parts.get(table, {}).get(name, []) + folders})
    return version


def restatements(sales: DataFrame) -> DataFrame:
    """What each load added to each sale month, and the month's totals after it."""
    added = sales.groupBy("load_month", utc_month_start("created_at").alias("sale_month")).agg(
        F.count("*").alias("new_orders"), F.sum("total_price").cast(REVENUE).alias("new_revenue"))
    so_far = Window.partitionBy("sale_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "load_month", "sale_month", "new_orders", "new_revenue",
        F.sum("new_orders").over(so_far).alias("orders_after"),
        F.sum("new_revenue").over(so_far).cast(REVENUE).alias("revenue_after"),
        (F.count("*").over(so_far) > 1).alias("restated"))


def load_sales_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract in instalments, one for each UTC month in which rows were pulled.

    Returns, for each load and sale month that gained sales, what was added and the month's totals
    afterwards, taken from the stored sales.  Finished loads are not run again.
    """
    job = f"sales_increments/{fingerprint(spark, data_dir, ('sale_records', *REFERENCES.values()))}"
    version = latest(spark, job)
    records = checked_records(Tables(spark, data_dir))
    # A few sale months for each load: rows are pulled within weeks of their sale.
    touched = records.groupBy("load_month").agg(F.collect_set("sale_month").alias("months"))
    for r in sorted(touched.collect()):
        step = str(r.load_month)
        if step in version.steps:
            continue
        run = sinks.new_run(spark, job)
        delivery = records.where(day_range("extracted_at", *month_bounds(r.load_month)))
        version = load(spark, data_dir, version, delivery, r.months, run)
        version = commit(spark, run, version.with_step(step, f"{run}/sales"))
    return restatements(StoredTables(spark, data_dir, version).read("sales", schema=LOADED))


# The same result written as DuckDB SQL over the raw tables: an independent check used by the tests.
LOAD_SALES_INCREMENTS_SQL = """
WITH added AS (
  SELECT CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS load_month,
         CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS sale_month,
         count(*) AS orders, sum(total_price) AS revenue
  FROM (SELECT DISTINCT * FROM sale_records)
  WHERE customer_id IN (SELECT id FROM customers) AND product_id IN (SELECT id FROM products)
    AND sales_agent_id IN (SELECT id FROM sales_agents)
  GROUP BY ALL)
SELECT load_month, sale_month, orders, revenue, sum(orders) OVER w, sum(revenue) OVER w, count(*) OVER w > 1
FROM added WINDOW w AS (PARTITION BY sale_month ORDER BY load_month)"""
