"""The filtered sales export with display headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import display_date
from millstone.operators.keys import join_splitting_hot_keys
from millstone.operators.filters import (
    NO_FILTER,
    SalesFilter,
    filter_customer_type,
    filter_region,
    scoped_records,
    scoped_sales,
)
from millstone.sources.tables import Tables

# Column headers of the sales export, in order.
EXPORT_HEADERS = ("Sale ID", "Date", "Customer", "Type", "City", "Region", "Product", "Quantity", "Price/Unit",
                  "Total", "Payment Type", "Payment Status", "Channel", "Agent", "Notes")


def sales_export_rows(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """One row per filtered sale with an existing customer and product,
    newest first, under the export headers; the date is the UTC day as M/d/yyyy."""
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                                   "customer_type", F.col("province_id").alias("c_province_id"),
                                   F.col("city_id").alias("c_city_id"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    provinces = t.provinces.select(F.col("id").alias("c_province_id"), F.col("name").alias("province_name"))
    cities = t.cities.select(F.col("id").alias("c_city_id"), F.col("name").alias("city_name"))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("agent_name"))
    agents = t.sales_agents.select(F.col("id").alias("sales_agent_id"), "user_id").join(users, "user_id", "left")
    rows = (join_splitting_hot_keys(scoped_sales(t, f), customers, "customer_id", keys_from=scoped_records(t, f))
            .join(products, "product_id", "inner")
            .join(provinces, "c_province_id", "left")
            .join(cities, "c_city_id", "left")
            .join(agents, "sales_agent_id", "left"))
    rows = filter_customer_type(rows, f.customer_type)
    rows = filter_region(rows, f.region)
    values = [F.col("id"), display_date("created_at"), F.col("customer_name"), F.col("customer_type"),
              F.col("city_name"), F.col("province_name"), F.col("product_name"), F.col("quantity"),
              F.col("price_per_unit"), F.col("total_price"), F.col("payment_type"), F.col("payment_status"),
              F.col("sales_channel"), F.col("agent_name"), F.col("notes")]
    return (rows.orderBy(F.desc("created_at"), F.desc("id"))
            .select(*[v.alias(h) for v, h in zip(values, EXPORT_HEADERS)]))
