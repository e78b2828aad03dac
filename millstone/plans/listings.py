"""Listing, directory and lookup jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.parsing import parse_id
from millstone.operators import listings as ops
from millstone.sources import sinks
from millstone.sources.tables import Tables


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with customer, product and agent names, newest first."""
    return ops.sales_ledger(Tables(spark, data_dir))


def sales_ledger_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with names, agent type and the customer's province and city."""
    return ops.sales_ledger_geo(Tables(spark, data_dir))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers with location names, newest first."""
    return ops.customer_directory(Tables(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's sales with product and agent names, newest first."""
    return ops.customer_history(Tables(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: sales, total spent and amount pending."""
    return ops.customer_summary(Tables(spark, data_dir))


def agent_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """All agents with their user's name and email, by name."""
    return ops.agent_roster(Tables(spark, data_dir))


def customers_by_type(spark: SparkSession, data_dir: str, customer_type: str = "B2C") -> DataFrame:
    """The customer directory restricted to exactly B2B or B2C."""
    return ops.customers_by_type(Tables(spark, data_dir), customer_type)


def products_for_segment(spark: SparkSession, data_dir: str, customer_type: str = "B2B") -> DataFrame:
    """Products aimed at a customer type or at both, by name."""
    return ops.products_for_segment(Tables(spark, data_dir), customer_type)


def products_by_target(spark: SparkSession, data_dir: str, target: str = "B2C") -> DataFrame:
    """Products whose target customer equals ``target`` exactly."""
    return ops.products_by_target(Tables(spark, data_dir), target)


def lookup_sales_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every sale id named in the sale request batch."""
    t = Tables(spark, data_dir)
    ids = t.sale_requests.select(parse_id("sale_id").alias("id")).where(F.col("id").isNotNull())
    return ops.lookup_sales(t, ids)


def lookup_products_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every product id named in the product request batch."""
    t = Tables(spark, data_dir)
    ids = t.product_requests.select(parse_id("product_id").alias("id"))
    return ops.lookup_products(t, ids)


def lookup_customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every customer id named in the customer request batch."""
    t = Tables(spark, data_dir)
    ids = t.customer_requests.select(parse_id("customer_id").alias("id"))
    return ops.lookup_customers(t, ids)


def cities_of(spark: SparkSession, data_dir: str, province_ids: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Cities of the given provinces, by name."""
    return ops.cities_of(Tables(spark, data_dir), list(province_ids))


def towns_of(spark: SparkSession, data_dir: str, city_ids: tuple[int, ...] = (5, 6, 7)) -> DataFrame:
    """Towns of the given cities, by name."""
    return ops.towns_of(Tables(spark, data_dir), list(city_ids))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with id, name, email and role only, by name."""
    return ops.user_directory(Tables(spark, data_dir))


def users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the onboarding forms' email addresses to existing accounts."""
    t = Tables(spark, data_dir)
    return ops.users_by_email(t, t.agent_requests.select("email"))


def province_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces by name."""
    return ops.province_list(Tables(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every customer's profile, write one JSON record per customer and
    return the profiles.

    They are stored as a table first, from which both the records and the result are
    read: one task has to read a whole record, which takes far less room there than as text.
    """
    profiles = ops.customer_profiles(Tables(spark, data_dir))
    run = sinks.new_run(spark, "customer_profiles")
    sinks.write_parquet(profiles, f"{run}/table")
    stored = spark.read.schema(profiles.schema).parquet(f"{run}/table")
    sinks.write_json(stored, f"{run}/profiles")
    sinks.commit(spark, run)
    return stored


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
_SALES = "WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records)"
_SALE_COLS = ("s.id, s.customer_id, s.product_id, s.quantity, s.price_per_unit, s.subtotal, s.tax_rate, "
              "s.tax_amount, s.total_price, s.payment_type, s.payment_status, s.sales_channel, "
              "s.sales_agent_id, s.notes, s.created_at, s.updated_at")

SALES_LEDGER_SQL = _SALES + f"""
SELECT {_SALE_COLS}, c.full_name AS customer_name, c.customer_type, p.name AS product_name,
       u.name AS agent_name
FROM sales s JOIN customers c ON c.id = s.customer_id JOIN products p ON p.id = s.product_id
LEFT JOIN sales_agents a ON a.id = s.sales_agent_id LEFT JOIN users u ON u.id = a.user_id
ORDER BY s.created_at DESC, s.id DESC"""

SALES_LEDGER_GEO_SQL = _SALES + f"""
SELECT {_SALE_COLS}, c.full_name AS customer_name, p.name AS product_name, u.name AS agent_name,
       a.agent_type, pr.name AS province_name, ci.name AS city_name
FROM sales s JOIN customers c ON c.id = s.customer_id JOIN products p ON p.id = s.product_id
JOIN sales_agents a ON a.id = s.sales_agent_id JOIN users u ON u.id = a.user_id
LEFT JOIN provinces pr ON pr.id = c.province_id LEFT JOIN cities ci ON ci.id = c.city_id
ORDER BY s.created_at DESC, s.id DESC"""

_DIRECTORY = """
SELECT c.*, p.name AS province_name, ci.name AS city_name, tw.name AS town_name
FROM customers c LEFT JOIN provinces p ON p.id = c.province_id LEFT JOIN cities ci ON ci.id = c.city_id
LEFT JOIN towns tw ON tw.id = c.town_id"""

CUSTOMER_DIRECTORY_SQL = _DIRECTORY + """
ORDER BY c.created_at DESC, c.id DESC"""

CUSTOMERS_BY_TYPE_SQL = _DIRECTORY + """
WHERE c.customer_type = 'B2C' ORDER BY c.created_at DESC, c.id DESC"""

CUSTOMER_HISTORY_SQL = _SALES + """
SELECT s.customer_id, s.id, s.created_at, s.quantity, s.price_per_unit, s.total_price, s.payment_type,
       s.payment_status, p.name AS product_name, u.name AS agent_name
FROM sales s JOIN products p ON p.id = s.product_id
LEFT JOIN sales_agents a ON a.id = s.sales_agent_id LEFT JOIN users u ON u.id = a.user_id
ORDER BY s.customer_id, s.created_at DESC, s.id DESC"""

CUSTOMER_SUMMARY_SQL = _SALES + """
SELECT c.id AS customer_id, COUNT(s.id) AS total_orders,
       CAST(COALESCE(SUM(s.total_price), 0) AS DECIMAL(22,2)) AS total_spent,
       CAST(COALESCE(SUM(s.total_price) FILTER (WHERE s.payment_status = 'pending'), 0) AS DECIMAL(22,2))
         AS pending_amount
FROM customers c LEFT JOIN sales s ON s.customer_id = c.id GROUP BY c.id"""

AGENT_ROSTER_SQL = """
SELECT a.id, a.agent_type, a.commission_rate, a.is_active, u.name, u.email
FROM sales_agents a JOIN users u ON u.id = a.user_id"""

PRODUCTS_FOR_SEGMENT_SQL = """
SELECT id, name, category, target_customer, unit, weight_per_unit, price_per_unit, is_active, product_type,
       created_at, updated_at
FROM products WHERE target_customer IN ('B2B', 'Both')"""

PRODUCTS_BY_TARGET_SQL = """
SELECT id, name, category, target_customer, unit, weight_per_unit, price_per_unit, is_active, product_type,
       created_at, updated_at
FROM products WHERE target_customer = 'B2C'"""

LOOKUP_SALES_BY_ID_SQL = _SALES + """
, ids AS (
  SELECT DISTINCT CAST(trim(sale_id) AS BIGINT) AS id FROM sale_requests
  WHERE regexp_full_match(trim(sale_id), '[0-9]+') AND TRY_CAST(trim(sale_id) AS BIGINT) > 0),
hits AS (
  SELECT s.id, c.full_name AS customer_name, c.customer_type, p.name AS product_name, u.name AS agent_name,
         s.total_price, s.created_at
  FROM sales s JOIN customers c ON c.id = s.customer_id JOIN products p ON p.id = s.product_id
  LEFT JOIN sales_agents a ON a.id = s.sales_agent_id LEFT JOIN users u ON u.id = a.user_id)
SELECT ids.id, hits.id IS NOT NULL AS found, customer_name, customer_type, product_name, agent_name,
       total_price, created_at
FROM ids LEFT JOIN hits ON hits.id = ids.id"""

LOOKUP_PRODUCTS_BY_ID_SQL = """
WITH ids AS (
  SELECT DISTINCT CAST(trim(product_id) AS BIGINT) AS id FROM product_requests
  WHERE regexp_full_match(trim(product_id), '[0-9]+') AND TRY_CAST(trim(product_id) AS BIGINT) > 0)
SELECT ids.id, p.id IS NOT NULL AS found, p.name, p.category, p.target_customer, p.unit, p.weight_per_unit,
       p.price_per_unit, p.is_active, p.product_type, p.created_at, p.updated_at
FROM ids LEFT JOIN products p ON p.id = ids.id"""

LOOKUP_CUSTOMERS_BY_ID_SQL = """
WITH ids AS (
  SELECT DISTINCT CAST(trim(customer_id) AS BIGINT) AS id FROM customer_requests
  WHERE regexp_full_match(trim(customer_id), '[0-9]+') AND TRY_CAST(trim(customer_id) AS BIGINT) > 0),
d AS (""" + _DIRECTORY + """)
SELECT ids.id, d.id IS NOT NULL AS found, d.* EXCLUDE (id)
FROM ids LEFT JOIN d ON d.id = ids.id"""

CITIES_OF_SQL = """SELECT id, province_id, name FROM cities WHERE province_id IN (1, 3)"""

TOWNS_OF_SQL = """SELECT id, city_id, name FROM towns WHERE city_id IN (5, 6, 7)"""

USER_DIRECTORY_SQL = """SELECT id, name, email, role FROM users"""

USERS_BY_EMAIL_SQL = """
WITH wanted AS (SELECT DISTINCT lower(trim(email)) AS email FROM agent_requests WHERE email IS NOT NULL)
SELECT w.email, u.id AS user_id, u.name, u.role
FROM wanted w JOIN users u ON lower(trim(u.email)) = w.email"""

PROVINCE_LIST_SQL = """SELECT id, name FROM provinces"""
