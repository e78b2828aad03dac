"""Jobs that look from the recorded sales to what comes next: invoices, demand and customers who return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import forecast, invoices, returning
from millstone.plans.maintenance import checkpointed
from millstone.sources import sinks
from millstone.sources.tables import Tables

AFTER_EXTRACT = dt.date(2025, 1, 1)  # first month without sales in the shipped extract


def demand_forecast(spark: SparkSession, data_dir: str, today: dt.date = AFTER_EXTRACT) -> DataFrame:
    """Expected quantity per product for the next three months, with a backtest on the last three."""
    return forecast.demand_forecast(Tables(spark, data_dir), today, checkpointed)


def returning_customers(spark: SparkSession, data_dir: str, start: dt.date = AFTER_EXTRACT) -> DataFrame:
    """Each customer's chance to buy in the next quarter, with a backtest on the last one."""
    return returning.returning_customers(Tables(spark, data_dir), start, checkpointed)


def monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every customer's monthly invoices, one JSON record each, and return them as read back."""
    found = invoices.monthly_invoices(Tables(spark, data_dir))
    run = sinks.new_run(spark, "monthly_invoices")
    sinks.write_json(found, f"{run}/invoices")
    sinks.commit(spark, run)
    return sinks.read_json(spark, f"{run}/invoices", found.schema)


# The same result written as DuckDB SQL over the raw tables: an independent check used by the tests.
MONTHLY_INVOICES_SQL = """
WITH s AS (
  SELECT DISTINCT * EXCLUDE (extracted_at), CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM sale_records)
SELECT c.id, month, c.full_name, coalesce(nullif(trim(c.whatsapp), ''), nullif(trim(c.contact), '')),
       list({id: s.id, created_at: s.created_at, product_name: p.name, quantity: s.quantity,
             price_per_unit: s.price_per_unit, tax_rate: s.tax_rate, total_price: s.total_price}
            ORDER BY s.created_at, s.id),
       CAST(round(sum(CAST(s.quantity AS DECIMAL(18,2)) * s.price_per_unit * coalesce(s.tax_rate, 0)), 0) * 0.01 AS DECIMAL(22,2)),
       sum(s.total_price), coalesce(sum(s.total_price) FILTER (s.payment_status = 'pending'), 0)
FROM s JOIN customers c ON c.id = s.customer_id LEFT JOIN products p ON p.id = s.product_id
GROUP BY ALL"""
