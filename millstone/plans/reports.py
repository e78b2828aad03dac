"""Filtered report jobs over a data folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import reports as ops
from millstone.operators.filters import NO_FILTER, SalesFilter
from millstone.plans.defaults import B2B_PHONE, FIRST_HALF_2024, SECOND_HALF_2024
from millstone.sources import sinks
from millstone.sources.tables import Tables


def report_revenue(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Revenue of the sales matching ``f``."""
    return ops.report_revenue(Tables(spark, data_dir), f)


def report_orders(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Number of sales matching ``f``."""
    return ops.report_orders(Tables(spark, data_dir), f)


def avg_order_value(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Mean sale total under ``f``, rounded to a whole number (halves up)."""
    return ops.avg_order_value(Tables(spark, data_dir), f)


def active_products_sold(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Distinct products sold under ``f`` that are active in the catalog."""
    return ops.active_products_sold(Tables(spark, data_dir), f)


def monthly_trend(spark: SparkSession, data_dir: str, f: SalesFilter = B2B_PHONE) -> DataFrame:
    """Revenue per UTC month under ``f``, ascending."""
    return ops.monthly_trend(Tables(spark, data_dir), f)


def payment_methods(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Revenue per payment type under ``f``."""
    return ops.payment_methods(Tables(spark, data_dir), f)


def customer_type_revenue(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """Revenue per customer type with sales under ``f``."""
    return ops.customer_type_revenue(Tables(spark, data_dir), f)


def regional_performance(spark: SparkSession, data_dir: str, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue and orders per province, highest revenue first."""
    return ops.regional_performance(Tables(spark, data_dir), f)


def top_products(spark: SparkSession, data_dir: str, f: SalesFilter = FIRST_HALF_2024) -> DataFrame:
    """The five products with the highest revenue under ``f``."""
    return ops.top_products(Tables(spark, data_dir), f)


def regional_report(spark: SparkSession, data_dir: str,
                    f: SalesFilter = replace(FIRST_HALF_2024, region="sUNDARA")) -> DataFrame:
    """Report totals for one region, the region given in any letter case."""
    return ops.report_totals(Tables(spark, data_dir), f)


def payment_summary(spark: SparkSession, data_dir: str, f: SalesFilter = SECOND_HALF_2024) -> DataFrame:
    """Sales count, revenue, upfront and credit amounts under ``f``."""
    return ops.payment_summary(Tables(spark, data_dir), f)


def city_performance(spark: SparkSession, data_dir: str, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue and orders per customer city with its province."""
    return ops.city_performance(Tables(spark, data_dir), f)


def report_document(spark: SparkSession, data_dir: str,
                    f: SalesFilter = replace(FIRST_HALF_2024, region="NORTHVALE")) -> DataFrame:
    """Build the filtered report, write it as one JSON record and return it
    as read back from the written file."""
    doc = ops.report_document(Tables(spark, data_dir), f)
    run = sinks.new_run(spark, "report_document")
    sinks.write_json(doc.coalesce(1), f"{run}/report")
    sinks.commit(spark, run)
    return sinks.read_json(spark, f"{run}/report", doc.schema)


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
_BASE = """WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records),
base AS (
  SELECT s.*, c.customer_type, c.province_id AS customer_province_id, c.city_id AS customer_city_id
  FROM sales s JOIN customers c ON c.id = s.customer_id
  WHERE {where})"""
_H1 = ("s.created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
       "AND s.created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")
_H2 = ("s.created_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' "
       "AND s.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
_ROUND_AVG = "CAST(COALESCE(FLOOR(AVG(total_price) + 0.5), 0) AS BIGINT)"

REPORT_REVENUE_SQL = _BASE.format(where=_H1) + """
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(22,2)) AS total_revenue FROM base"""

REPORT_ORDERS_SQL = _BASE.format(where=_H1) + """
SELECT COUNT(*) AS total_orders FROM base"""

AVG_ORDER_VALUE_SQL = _BASE.format(where=_H1) + f"""
SELECT {_ROUND_AVG} AS avg_order_value FROM base"""

ACTIVE_PRODUCTS_SOLD_SQL = _BASE.format(where=_H1) + """
SELECT COUNT(DISTINCT b.product_id) AS active_products
FROM base b JOIN products p ON p.id = b.product_id WHERE p.is_active"""

MONTHLY_TREND_SQL = _BASE.format(where="c.customer_type = 'B2B' AND s.sales_channel = 'phone'") + """
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month,
       CAST(SUM(total_price) AS DECIMAL(22,2)) AS revenue
FROM base GROUP BY 1 ORDER BY 1"""

PAYMENT_METHODS_SQL = _BASE.format(where=_H1) + """
SELECT payment_type AS type, CAST(SUM(total_price) AS DECIMAL(22,2)) AS amount FROM base GROUP BY 1"""

CUSTOMER_TYPE_REVENUE_SQL = _BASE.format(where=_H1) + """
SELECT customer_type AS type, CAST(SUM(total_price) AS DECIMAL(22,2)) AS revenue FROM base GROUP BY 1"""

REGIONAL_PERFORMANCE_SQL = _BASE.format(where="TRUE") + """
SELECT p.name, CAST(SUM(b.total_price) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders
FROM base b JOIN provinces p ON p.id = b.customer_province_id
GROUP BY p.name ORDER BY revenue DESC, p.name"""

TOP_PRODUCTS_SQL = _BASE.format(where=_H1) + """
SELECT p.id AS product_id, p.name, CAST(SUM(b.quantity) AS DECIMAL(20,2)) AS units_sold,
       CAST(SUM(b.total_price) AS DECIMAL(22,2)) AS revenue
FROM base b JOIN products p ON p.id = b.product_id
GROUP BY p.id, p.name ORDER BY revenue DESC, product_id LIMIT 5"""

REGIONAL_REPORT_SQL = _BASE.format(where=_H1) + f"""
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(22,2)) AS total_revenue, COUNT(*) AS total_orders,
       {_ROUND_AVG} AS avg_order_value
FROM base b JOIN provinces p ON p.id = b.customer_province_id WHERE lower(p.name) = lower('sUNDARA')"""

PAYMENT_SUMMARY_SQL = _BASE.format(where=_H2) + """
SELECT COUNT(*) AS total_sales, CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE payment_type IN ('cash', 'bank_transfer')), 0)
            AS DECIMAL(22,2)) AS paid_upfront_amount,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE payment_type = 'credit'), 0) AS DECIMAL(22,2))
            AS credit_amount
FROM base"""

CITY_PERFORMANCE_SQL = _BASE.format(where="TRUE") + """
SELECT ci.id AS city_id, ci.name AS city_name, p.name AS province_name,
       CAST(SUM(b.total_price) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders
FROM base b JOIN cities ci ON ci.id = b.customer_city_id LEFT JOIN provinces p ON p.id = ci.province_id
GROUP BY ci.id, ci.name, p.name ORDER BY revenue DESC, city_id"""
