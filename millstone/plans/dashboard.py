"""Dashboard jobs over all sales of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import dashboard as ops
from millstone.operators import reports
from millstone.plans.defaults import AS_OF
from millstone.sources import sinks
from millstone.sources.tables import Tables


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over all sales (tax, returns and unpaid sales included)."""
    return ops.total_revenue(Tables(spark, data_dir).sales)


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales, each sale id counted once."""
    return ops.total_sales(Tables(spark, data_dir).sales)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers, with or without sales."""
    return ops.total_customers(Tables(spark, data_dir).customers)


def pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and number of sales awaiting payment."""
    return ops.pending_payments(Tables(spark, data_dir).sales)


def channels_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct sales channels in use."""
    return ops.channels_count(Tables(spark, data_dir).sale_records)


def payment_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per payment type."""
    return ops.payment_type_totals(Tables(spark, data_dir).sales)


def customer_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer type, 0 for a type whose customers bought nothing."""
    t = Tables(spark, data_dir)
    return ops.customer_type_totals(t.customers, t.sales)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales and revenue per sales channel."""
    return ops.channel_performance(Tables(spark, data_dir).sales)


def new_customers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers created in the UTC calendar month of ``as_of``."""
    return ops.new_customers(Tables(spark, data_dir).customers, as_of)


def recent_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` latest sales of existing customers, newest first."""
    t = Tables(spark, data_dir)
    return ops.recent_sales(t.sales, t.customers, k, t.sale_records)


def period_kpis(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders and revenue for the day, Monday-based week and month through ``as_of``."""
    return ops.period_kpis(Tables(spark, data_dir).sales, as_of)


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and pending amount per agent, zeros for agents without sales."""
    t = Tables(spark, data_dir)
    return ops.agent_performance(t.sales, t.sales_agents, t.users)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue."""
    return reports.top_customers(Tables(spark, data_dir), k)


def dashboard_document(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Build the dashboard record, write it as one JSON record and return it
    as read back from the written file."""
    t = Tables(spark, data_dir)
    doc = ops.dashboard_document(t.sales, t.customers, as_of, keys_from=t.sale_records)
    run = sinks.new_run(spark, "dashboard_document")
    sinks.write_json(doc.coalesce(1), f"{run}/dashboard")
    sinks.commit(spark, run)
    return sinks.read_json(spark, f"{run}/dashboard", doc.schema)


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
# Copies of a sale row are identical, so SELECT DISTINCT collapses them.
SALES_CTE = "WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records)"

TOTAL_REVENUE_SQL = SALES_CTE + """
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(22,2)) AS revenue FROM sales"""

TOTAL_SALES_SQL = SALES_CTE + """
SELECT COUNT(*) AS sales FROM sales"""

TOTAL_CUSTOMERS_SQL = """SELECT COUNT(*) AS customers FROM customers"""

PENDING_PAYMENTS_SQL = SALES_CTE + """
SELECT CAST(COALESCE(SUM(total_price) FILTER (WHERE payment_status = 'pending'), 0) AS DECIMAL(22,2))
         AS pending_amount,
       COUNT(*) FILTER (WHERE payment_status = 'pending') AS pending_orders
FROM sales"""

CHANNELS_COUNT_SQL = SALES_CTE + """
SELECT COUNT(DISTINCT sales_channel) AS channels FROM sales"""

PAYMENT_TYPE_TOTALS_SQL = SALES_CTE + """
SELECT payment_type AS type, CAST(SUM(total_price) AS DECIMAL(22,2)) AS amount
FROM sales WHERE payment_type IS NOT NULL GROUP BY payment_type"""

CUSTOMER_TYPE_TOTALS_SQL = SALES_CTE + """
SELECT c.customer_type AS type, CAST(COALESCE(SUM(s.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM customers c LEFT JOIN sales s ON s.customer_id = c.id
GROUP BY c.customer_type"""

CHANNEL_PERFORMANCE_SQL = SALES_CTE + """
SELECT sales_channel AS channel, COUNT(*) AS count, CAST(SUM(total_price) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY sales_channel"""

NEW_CUSTOMERS_SQL = """
SELECT COUNT(*) AS new_customers FROM customers
WHERE created_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

RECENT_SALES_SQL = SALES_CTE + """
SELECT s.id, c.full_name AS customer, s.total_price, s.payment_status
FROM sales s JOIN customers c ON c.id = s.customer_id
ORDER BY s.created_at DESC, s.id DESC LIMIT 5"""

PERIOD_KPIS_SQL = SALES_CTE + """
, periods(period, period_start) AS (
  VALUES ('day', DATE '2024-12-15'), ('week', DATE '2024-12-09'), ('month', DATE '2024-12-01'))
SELECT p.period, p.period_start, COUNT(s.id) AS orders,
       CAST(COALESCE(SUM(s.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM periods p LEFT JOIN sales s
  ON CAST(timezone('UTC', s.created_at) AS DATE) BETWEEN p.period_start AND DATE '2024-12-15'
GROUP BY p.period, p.period_start"""

AGENT_PERFORMANCE_SQL = SALES_CTE + """
, per_agent AS (
  SELECT sales_agent_id, COUNT(*) AS orders, SUM(total_price) AS revenue,
         SUM(total_price) FILTER (WHERE payment_status = 'pending') AS pending
  FROM sales GROUP BY sales_agent_id)
SELECT a.id AS agent_id, u.name AS agent_name, COALESCE(p.orders, 0) AS orders,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(p.pending, 0) AS DECIMAL(22,2)) AS pending_amount
FROM sales_agents a LEFT JOIN users u ON u.id = a.user_id LEFT JOIN per_agent p ON p.sales_agent_id = a.id"""

TOP_CUSTOMERS_SQL = SALES_CTE + """
SELECT c.id AS customer_id, c.full_name, c.customer_type, COUNT(*) AS orders,
       CAST(SUM(s.total_price) AS DECIMAL(22,2)) AS revenue
FROM sales s JOIN customers c ON c.id = s.customer_id
GROUP BY c.id, c.full_name, c.customer_type
ORDER BY revenue DESC, customer_id LIMIT 10"""
