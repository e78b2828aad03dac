"""Data-quality checks.

Each check returns one row per violation, so a clean table gives an empty
result.  Row-level rules are evaluated in one pass per table (an array of
possible violations, exploded), with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone import schema
from millstone.functions.pricing import priced
from millstone.operators.keys import checked_broadcast, unknown_keys, unknown_references
from millstone.sources.tables import Tables

# Columns that must hold a value.
REQUIRED = {
    "customers": ("full_name", "customer_type", "contact"),
    "products": ("name", "price_per_unit"),
    "users": ("name", "email", "role"),
    "sales_agents": ("user_id",),
}
# Enumerated columns and their domains (exact case).
DOMAINS = {
    "customers": {"customer_type": schema.CUSTOMER_TYPES},
    "products": {"target_customer": schema.TARGET_CUSTOMERS, "unit": schema.UNITS},
    "users": {"role": schema.ROLES, "access_level": schema.ACCESS_LEVELS},
    "sales_agents": {"agent_type": schema.AGENT_TYPES},
}


def _violations(df: DataFrame, table: str) -> DataFrame:
    checks: list[Column] = []

    def add(column: str, rule: str, bad: Column) -> None:
        checks.append(F.when(bad, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))))

    for column in REQUIRED.get(table, ()):
        add(column, "required", F.col(column).isNull())
    for column, domain in DOMAINS.get(table, {}).items():
        add(column, "domain", F.col(column).isNotNull() & ~F.col(column).isin(*domain))
    for column, limit in schema.TEXT_LIMITS.get(table, {}).items():
        add(column, "length", F.coalesce(F.char_length(column) > limit, F.lit(False)))
    exploded = df.select("id", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return exploded.select(F.lit(table).alias("table_name"), "id", "v.column_name", "v.rule")


def check_columns(t: Tables) -> DataFrame:
    """Required values, enum domains and text lengths (in code points)."""
    parts = [_violations(getattr(t, name), name) for name in ("customers", "products", "users", "sales_agents")]
    return reduce(DataFrame.unionByName, parts)


def _duplicates(df: DataFrame, table: str, column: str, key: Column) -> DataFrame:
    return (df.select(key.cast("string").alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "copies"))


def _trimmed(col: str) -> Column:
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def differing_copies(rows: DataFrame, key: str) -> DataFrame:
    """Rows that share ``key`` with a different row, each distinct row once.

    Digests of whole rows are compared first (96 bits, null and missing values told apart), so that
    rows whose copies are all identical, nearly all of them, are never shuffled themselves.
    """
    values = [F.col(c) for c in rows.columns] + [F.isnull(c) for c in rows.columns]
    digests = rows.select(key, F.xxhash64(*values).alias("a"), F.hash(*values).alias("b")).groupBy(key).agg(
        F.min("a").alias("a"), F.max("a").alias("other_a"), F.min("b").alias("b"), F.max("b").alias("other_b"))
    suspects = digests.where("a != other_a or b != other_b").select(key)
    return rows.join(checked_broadcast(suspects), key, "left_semi").distinct()


def check_unique(t: Tables) -> DataFrame:
    """Values of unique keys occurring more than once.

    Province names compare ignoring case, user emails ignoring case and
    surrounding blanks; sale ids are checked after collapsing rows that are
    identical in every column (repeated deliveries).
    """
    parts = [
        _duplicates(t.provinces, "provinces", "id", F.col("id")),
        _duplicates(t.provinces, "provinces", "name", F.lower("name")),
        _duplicates(t.users, "users", "id", F.col("id")),
        _duplicates(t.users, "users", "email", F.lower(_trimmed("email"))),
        _duplicates(t.customers, "customers", "id", F.col("id")),
        _duplicates(t.products, "products", "id", F.col("id")),
        _duplicates(differing_copies(t.sale_records, "id"), "sale_records", "id", F.col("id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` names no parent row.

    The unknown values are found among the distinct referenced values first,
    so the child rows only meet that small set (see :mod:`millstone.operators.keys`).
    """
    refs = child.select("id", F.col(column).alias("value")).where(F.col("value").isNotNull())
    missing = unknown_keys(refs, "value", parent)
    return refs.join(missing, "value", "left_semi").select(
        F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), "value")


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-null reference names no parent row, over nine keys."""
    parts = [
        _orphans(t.cities, "cities", "province_id", t.provinces),
        _orphans(t.towns, "towns", "city_id", t.cities),
        _orphans(t.customers, "customers", "province_id", t.provinces),
        _orphans(t.customers, "customers", "city_id", t.cities),
        _orphans(t.customers, "customers", "town_id", t.towns),
        _orphans(t.sales_agents, "sales_agents", "user_id", t.users),
    ]
    return reduce(DataFrame.unionByName, parts + [_sale_orphans(t)])


def _sale_orphans(t: Tables) -> DataFrame:
    """The three sale references, checked in one pass over the extract."""
    parents = {"customer_id": t.customers, "product_id": t.products, "sales_agent_id": t.sales_agents}
    unknown, small = unknown_references(t.sale_records, parents)
    refs = t.sales.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in parents])).alias("r")) \
        .select("id", "r.column_name", "r.value")
    bad = unknown.select(F.col("column").alias("column_name"), "value")
    return refs.join(F.broadcast(bad) if small else bad, ["column_name", "value"], "left_semi").select(
        F.lit("sale_records").alias("table_name"), "id", "column_name", "value")


def location_mismatches(customers: DataFrame, cities: DataFrame, towns: DataFrame) -> DataFrame:
    """(customer_id, rule) for a city outside the customer's province or a town
    outside the customer's city; null keys and unknown ids raise nothing."""
    city_parent = cities.select(F.col("id").alias("city_id"), F.col("province_id").alias("city_province"))
    town_parent = towns.select(F.col("id").alias("town_id"), F.col("city_id").alias("town_city"))
    joined = (customers.select("id", "province_id", "city_id", "town_id")
              .join(city_parent, "city_id", "left").join(town_parent, "town_id", "left"))
    rules = F.array(
        F.when(F.col("province_id").isNotNull() & F.col("city_province").isNotNull()
               & (F.col("city_province") != F.col("province_id")), F.lit("city_not_in_province")),
        F.when(F.col("city_id").isNotNull() & F.col("town_city").isNotNull()
               & (F.col("town_city") != F.col("city_id")), F.lit("town_not_in_city")))
    return joined.select(F.col("id").alias("customer_id"), F.explode(F.array_compact(rules)).alias("rule"))


def check_location_hierarchy(t: Tables) -> DataFrame:
    """Customers whose city or town lies outside their province or city."""
    return location_mismatches(t.customers, t.cities, t.towns)


def sale_amount_audit(sales: DataFrame) -> DataFrame:
    """Sales whose stored subtotal, tax or total differ from the pricing rule
    (or whose tax amount is missing), with the expected amounts."""
    expected = priced(F.col("quantity"), F.col("price_per_unit"), F.col("tax_rate"))
    checked = sales.select(
        "id",
        expected["subtotal"].alias("expected_subtotal"),
        expected["tax_amount"].alias("expected_tax"),
        expected["total_price"].alias("expected_total"),
        F.coalesce(F.col("subtotal") == expected["subtotal"], F.lit(False)).alias("subtotal_ok"),
        F.coalesce(F.col("tax_amount") == expected["tax_amount"], F.lit(False)).alias("tax_ok"),
        F.coalesce(F.col("total_price") == expected["total_price"], F.lit(False)).alias("total_ok"))
    return checked.where(~(F.col("subtotal_ok") & F.col("tax_ok") & F.col("total_ok")))
