"""Data-quality jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import quality as ops
from millstone.sources.tables import Tables


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required values, enum domains and text lengths; one row per violation."""
    return ops.check_columns(Tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of unique keys occurring more than once."""
    return ops.check_unique(Tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose non-null reference names no parent row."""
    return ops.check_foreign_keys(Tables(spark, data_dir))


def check_location_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose city or town lies outside their province or city."""
    return ops.check_location_hierarchy(Tables(spark, data_dir))


def sale_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose stored amounts differ from the pricing rule."""
    return ops.sale_amount_audit(Tables(spark, data_dir).sales)


# The same results written as DuckDB SQL over the raw tables: an independent check used by the tests.
CHECK_COLUMNS_SQL = """
WITH v(table_name, id, column_name, rule) AS (
  SELECT 'customers', id, 'full_name', 'required' FROM customers WHERE full_name IS NULL
  UNION ALL SELECT 'customers', id, 'customer_type', 'required' FROM customers WHERE customer_type IS NULL
  UNION ALL SELECT 'customers', id, 'contact', 'required' FROM customers WHERE contact IS NULL
  UNION ALL SELECT 'products', id, 'name', 'required' FROM products WHERE name IS NULL
  UNION ALL SELECT 'products', id, 'price_per_unit', 'required' FROM products WHERE price_per_unit IS NULL
  UNION ALL SELECT 'users', id, 'name', 'required' FROM users WHERE name IS NULL
  UNION ALL SELECT 'users', id, 'email', 'required' FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', id, 'role', 'required' FROM users WHERE role IS NULL
  UNION ALL SELECT 'sales_agents', id, 'user_id', 'required' FROM sales_agents WHERE user_id IS NULL
  UNION ALL SELECT 'customers', id, 'customer_type', 'domain' FROM customers
    WHERE customer_type NOT IN ('B2B', 'B2C')
  UNION ALL SELECT 'products', id, 'target_customer', 'domain' FROM products
    WHERE target_customer NOT IN ('B2B', 'B2C', 'Both')
  UNION ALL SELECT 'products', id, 'unit', 'domain' FROM products WHERE unit NOT IN ('kg', 'bag')
  UNION ALL SELECT 'users', id, 'role', 'domain' FROM users WHERE role NOT IN ('admin', 'agent', 'accountant')
  UNION ALL SELECT 'users', id, 'access_level', 'domain' FROM users
    WHERE access_level NOT IN ('full', 'view', 'edit', 'custom')
  UNION ALL SELECT 'sales_agents', id, 'agent_type', 'domain' FROM sales_agents
    WHERE agent_type NOT IN ('B2B', 'B2C', 'Both')
  UNION ALL SELECT 'customers', id, 'full_name', 'length' FROM customers WHERE length(full_name) > 150
  UNION ALL SELECT 'customers', id, 'business_name', 'length' FROM customers WHERE length(business_name) > 100
  UNION ALL SELECT 'customers', id, 'contact', 'length' FROM customers WHERE length(contact) > 20
  UNION ALL SELECT 'customers', id, 'whatsapp', 'length' FROM customers WHERE length(whatsapp) > 20
  UNION ALL SELECT 'customers', id, 'email', 'length' FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'products', id, 'name', 'length' FROM products WHERE length(name) > 100
  UNION ALL SELECT 'products', id, 'category', 'length' FROM products WHERE length(category) > 50
  UNION ALL SELECT 'users', id, 'name', 'length' FROM users WHERE length(name) > 100
  UNION ALL SELECT 'users', id, 'email', 'length' FROM users WHERE length(email) > 100)
SELECT * FROM v"""

CHECK_UNIQUE_SQL = """
WITH k(table_name, key_column, key_value) AS (
  SELECT 'provinces', 'id', CAST(id AS VARCHAR) FROM provinces
  UNION ALL SELECT 'provinces', 'name', lower(name) FROM provinces
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR) FROM users
  UNION ALL SELECT 'users', 'email', lower(trim(email)) FROM users
  UNION ALL SELECT 'customers', 'id', CAST(id AS VARCHAR) FROM customers
  UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR) FROM products
  UNION ALL SELECT 'sale_records', 'id', CAST(id AS VARCHAR) FROM (SELECT DISTINCT * FROM sale_records))
SELECT table_name, key_column, key_value, COUNT(*) AS copies FROM k
GROUP BY ALL HAVING COUNT(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = """
WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records)
SELECT 'cities' AS table_name, id, 'province_id' AS column_name, province_id AS value FROM cities
  WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id FROM provinces)
UNION ALL SELECT 'towns', id, 'city_id', city_id FROM towns
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities)
UNION ALL SELECT 'customers', id, 'province_id', province_id FROM customers
  WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id FROM provinces)
UNION ALL SELECT 'customers', id, 'city_id', city_id FROM customers
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities)
UNION ALL SELECT 'customers', id, 'town_id', town_id FROM customers
  WHERE town_id IS NOT NULL AND town_id NOT IN (SELECT id FROM towns)
UNION ALL SELECT 'sales_agents', id, 'user_id', user_id FROM sales_agents
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'sale_records', id, 'customer_id', customer_id FROM sales
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers)
UNION ALL SELECT 'sale_records', id, 'product_id', product_id FROM sales
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'sale_records', id, 'sales_agent_id', sales_agent_id FROM sales
  WHERE sales_agent_id IS NOT NULL AND sales_agent_id NOT IN (SELECT id FROM sales_agents)"""

CHECK_LOCATION_HIERARCHY_SQL = """
SELECT c.id AS customer_id, 'city_not_in_province' AS rule
FROM customers c JOIN cities ci ON ci.id = c.city_id
WHERE c.province_id IS NOT NULL AND ci.province_id <> c.province_id
UNION ALL
SELECT c.id, 'town_not_in_city' FROM customers c JOIN towns tw ON tw.id = c.town_id
WHERE c.city_id IS NOT NULL AND tw.city_id <> c.city_id"""

SALE_AMOUNT_AUDIT_SQL = """
WITH sales AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM sale_records),
e AS (
  SELECT id, subtotal, tax_amount, total_price,
         CAST(quantity AS DECIMAL(38,4)) * price_per_unit AS sub_exact,
         CAST(quantity AS DECIMAL(38,4)) * price_per_unit * COALESCE(tax_rate, 0) * 0.01 AS tax_exact
  FROM sales),
r AS (
  SELECT id, subtotal, tax_amount, total_price,
         CAST(ROUND(sub_exact, 2) AS DECIMAL(12,2)) AS expected_subtotal,
         CAST(ROUND(tax_exact, 2) AS DECIMAL(12,2)) AS expected_tax,
         CAST(ROUND(sub_exact + tax_exact, 2) AS DECIMAL(12,2)) AS expected_total
  FROM e)
SELECT id, expected_subtotal, expected_tax, expected_total,
       COALESCE(subtotal = expected_subtotal, FALSE) AS subtotal_ok,
       COALESCE(tax_amount = expected_tax, FALSE) AS tax_ok,
       COALESCE(total_price = expected_total, FALSE) AS total_ok
FROM r WHERE NOT (COALESCE(subtotal = expected_subtotal, FALSE) AND COALESCE(tax_amount = expected_tax, FALSE)
                  AND COALESCE(total_price = expected_total, FALSE))"""
