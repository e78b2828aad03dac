"""Enriched listings, directories and lookups.

Dimension lookups against the fixed-size reference tables (provinces,
cities, towns, products, agents, users) are plain equi-joins; Spark's
size-checked broadcast picks them up.  The customer table grows with the
data, so sale-to-customer joins are shuffle joins whose hot keys adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.parsing import clean
from millstone.operators.aggregates import REVENUE, is_pending, zero
from millstone.operators.keys import checked_broadcast, join_splitting_hot_keys
from millstone.sources.tables import Tables, collapse_deliveries

SALE_COLUMNS = [
    "id", "customer_id", "product_id", "quantity", "price_per_unit", "subtotal", "tax_rate", "tax_amount",
    "total_price", "payment_type", "payment_status", "sales_channel", "sales_agent_id", "notes",
    "created_at", "updated_at",
]
CUSTOMER_COLUMNS = [
    "id", "full_name", "customer_type", "business_name", "contact", "whatsapp", "email", "address",
    "province_id", "city_id", "town_id", "created_at", "updated_at",
]
PRODUCT_COLUMNS = [
    "id", "name", "category", "target_customer", "unit", "weight_per_unit", "price_per_unit", "is_active",
    "product_type", "created_at", "updated_at",
]


def newest_first(df: DataFrame) -> DataFrame:
    """Full sort on creation time, newest first, ties by higher id."""
    return df.orderBy(F.desc("created_at"), F.desc("id"))


def name_key(col: Column | str = "name") -> Column:
    """Sort key that ignores letter case and accents."""
    return F.collate(F.col(col) if isinstance(col, str) else col, "UNICODE_CI_AI")


def by_name(df: DataFrame, column: str = "name") -> DataFrame:
    """Alphabetical listing ignoring case and accents, ties by id."""
    return df.orderBy(name_key(column), F.asc("id"))


def agent_names(t: Tables) -> DataFrame:
    """sales_agent_id -> agent_name, through the agent's own user.

    The agent id is never matched against user ids directly.
    """
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("agent_name"))
    return t.sales_agents.select(F.col("id").alias("sales_agent_id"), "user_id").join(users, "user_id", "inner") \
        .select("sales_agent_id", "agent_name")


def sales_ledger(t: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Every sale with an existing customer and product, with customer name and
    type, product name and (optional) agent name, newest first."""
    records = t.sale_records if sales is None else sales
    sales = t.sales if sales is None else sales
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                                   "customer_type")
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    out = (join_splitting_hot_keys(sales, customers, "customer_id", keys_from=records)
           .join(products, "product_id", "inner")
           .join(agent_names(t), "sales_agent_id", "left")
           .select(*SALE_COLUMNS, "customer_name", "customer_type", "product_name", "agent_name"))
    return newest_first(out)


def sales_ledger_geo(t: Tables) -> DataFrame:
    """Sales with customer, product and agent names, agent type, and the
    customer's province and city names; agent and its user are required."""
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                                   F.col("province_id").alias("c_province_id"), F.col("city_id").alias("c_city_id"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("agent_name"))
    agents = t.sales_agents.select(F.col("id").alias("sales_agent_id"), "user_id", "agent_type") \
        .join(users, "user_id", "inner").drop("user_id")
    provinces = t.provinces.select(F.col("id").alias("c_province_id"), F.col("name").alias("province_name"))
    cities = t.cities.select(F.col("id").alias("c_city_id"), F.col("name").alias("city_name"))
    out = (join_splitting_hot_keys(t.sales, customers, "customer_id", keys_from=t.sale_records)
           .join(products, "product_id", "inner")
           .join(agents, "sales_agent_id", "inner")
           .join(provinces, "c_province_id", "left")
           .join(cities, "c_city_id", "left")
           .select(*SALE_COLUMNS, "customer_name", "product_name", "agent_name", "agent_type",
                   "province_name", "city_name"))
    return newest_first(out)


def with_location_names(t: Tables, customers: DataFrame) -> DataFrame:
    """Customers plus province_name, city_name and town_name, each looked up
    by the customer's own key (no hierarchy check)."""
    provinces = t.provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    cities = t.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    towns = t.towns.select(F.col("id").alias("town_id"), F.col("name").alias("town_name"))
    return (customers.join(provinces, "province_id", "left")
            .join(cities, "city_id", "left")
            .join(towns, "town_id", "left")
            .select(*CUSTOMER_COLUMNS, "province_name", "city_name", "town_name"))


def customer_directory(t: Tables) -> DataFrame:
    """All customers with location names, newest first."""
    return newest_first(with_location_names(t, t.customers))


def customers_by_type(t: Tables, customer_type: str | None) -> DataFrame:
    """The directory restricted to exactly ``B2B`` or ``B2C``; any other value
    (other case, empty, unknown) applies no filter."""
    customers = t.customers
    if customer_type in ("B2B", "B2C"):
        customers = customers.where(F.col("customer_type") == F.lit(customer_type))
    return newest_first(with_location_names(t, customers))


def history_lines(t: Tables) -> DataFrame:
    """Sales whose product exists, with product_name and agent_name.

    The agents are counted and sent to every task if few enough, so that sales aren't shuffled by agent.
    """
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (t.sales.join(products, "product_id", "inner")
            .join(checked_broadcast(agent_names(t)), "sales_agent_id", "left"))


def _only(df: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``ids`` (a table with column ``id``)."""
    return df if ids is None else df.join(ids.select(F.col("id").alias(key)).distinct(), key, "left_semi")


def customer_history(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Each customer's sales with product and agent names, newest first
    (only the customers in ``ids`` when given)."""
    return (_only(history_lines(t), ids, "customer_id")
            .select("customer_id", "id", "created_at", "quantity", "price_per_unit", "total_price",
                    "payment_type", "payment_status", "product_name", "agent_name")
            .orderBy(F.asc("customer_id"), F.desc("created_at"), F.desc("id")))


def customer_summary(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Per customer: sales count, total spent, amount pending; zeros without sales.

    Sales are aggregated per customer first (map-side partial aggregation
    absorbs a hot customer), then joined to the customer ids.
    """
    per_customer = _only(t.sales, ids, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("spent"),
        F.sum(F.when(is_pending(), F.col("total_price"))).alias("pending"))
    return (_only(t.customers.select(F.col("id").alias("customer_id")), ids, "customer_id")
            .join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("spent", zero()).cast(REVENUE).alias("total_spent"),
                    F.coalesce("pending", zero()).cast(REVENUE).alias("pending_amount")))


def customer_profiles(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Per customer: directory record, full sales history newest first, totals.

    The history array holds all of a customer's sales with an existing
    product; the flat :func:`customer_history` is the form to use when one
    customer's history is too large for one record.
    """
    lines = _only(history_lines(t), ids, "customer_id")
    sale = F.struct("id", "created_at", "quantity", "total_price", "payment_type", "payment_status", "product_name", "agent_name")
    # Sorted by time, then by the sale's first field, its id.  Sales without a time come first.
    time = F.coalesce(F.unix_micros("created_at"), F.lit(2**63 - 1))
    timed = F.collect_list(F.struct(time.alias("time"), sale.alias("sale")))
    hist = (lines.groupBy(F.col("customer_id").alias("id")).agg(F.sort_array(timed, asc=False).alias("h"))
            .select("id", F.col("h.sale").alias("history")))
    summary = customer_summary(t, ids).withColumnRenamed("customer_id", "id")
    empty = F.array().cast(hist.schema["history"].dataType)
    return (with_location_names(t, _only(t.customers, ids, "id"))
            .join(hist, "id", "left")
            .join(summary, "id", "left")
            .select(*CUSTOMER_COLUMNS, "province_name", "city_name", "town_name",
                    F.coalesce("history", empty).alias("history"),
                    "total_orders", "total_spent", "pending_amount"))


def agent_roster(t: Tables) -> DataFrame:
    """Agents whose user exists, inactive included, with the user's name and
    email, by name ignoring case and accents."""
    users = t.users.select(F.col("id").alias("user_id"), "name", "email")
    out = t.sales_agents.join(users, "user_id", "inner").select(
        "id", "agent_type", "commission_rate", "is_active", "name", "email")
    return by_name(out)


def products_for_segment(t: Tables, customer_type: str | None) -> DataFrame:
    """Products aimed at ``customer_type`` or at ``Both``, inactive included,
    by name; a value other than exactly B2B or B2C returns all products."""
    products = t.products.select(*PRODUCT_COLUMNS)
    if customer_type in ("B2B", "B2C"):
        products = products.where(F.col("target_customer").isin(customer_type, "Both"))
    return by_name(products)


def products_by_target(t: Tables, target: str) -> DataFrame:
    """Products whose target_customer equals ``target`` exactly (Both is no wildcard)."""
    return t.products.select(*PRODUCT_COLUMNS).where(F.col("target_customer") == F.lit(target))


def lookup_sales(t: Tables, ids: DataFrame) -> DataFrame:
    """Enriched sales for a table of ``id`` values, reporting misses.

    A listed id is found when its sale has an existing customer and product.
    """
    customers = t.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
                                   "customer_type")
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    wanted = ids.select("id").distinct()
    # Only the wanted rows of the extract are collapsed.
    records = t.sale_records.join(wanted, "id", "left_semi")
    hits = (join_splitting_hot_keys(collapse_deliveries(records), customers, "customer_id", keys_from=records)
            .join(products, "product_id", "inner")
            .join(agent_names(t), "sales_agent_id", "left")
            .select("id", F.lit(True).alias("hit"), "customer_name", "customer_type", "product_name",
                    "agent_name", "total_price", "created_at"))
    return wanted.join(hits, "id", "left").select(
        "id", F.coalesce("hit", F.lit(False)).alias("found"), "customer_name", "customer_type", "product_name",
        "agent_name", "total_price", "created_at")


def lookup_by_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` for a table of wanted ``id`` values, plus one row per
    missing id: all columns of ``rows`` and ``found``.  Ids are taken once."""
    wanted = ids.select("id").where(F.col("id").isNotNull()).distinct()
    hits = rows.join(wanted, "id", "left_semi").withColumn("_hit", F.lit(True))
    return wanted.join(hits, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("found"), *[c for c in rows.columns if c != "id"])


def lookup_products(t: Tables, ids: DataFrame) -> DataFrame:
    """Catalog rows for a table of wanted ``id`` values, with a found flag."""
    return lookup_by_id(t.products.select(*PRODUCT_COLUMNS), ids)


def lookup_customers(t: Tables, ids: DataFrame) -> DataFrame:
    """Directory records (with location names) for the wanted customer ids."""
    return lookup_by_id(with_location_names(t, t.customers), ids)


def cities_of(t: Tables, province_ids: list[int]) -> DataFrame:
    """Cities of the given provinces, by name."""
    return by_name(t.cities.where(F.col("province_id").isin(list(province_ids)))
                   .select("id", "province_id", "name"))


def towns_of(t: Tables, city_ids: list[int]) -> DataFrame:
    """Towns of the given cities, by name."""
    return by_name(t.towns.where(F.col("city_id").isin(list(city_ids))).select("id", "city_id", "name"))


def user_directory(t: Tables) -> DataFrame:
    """Users with only id, name, email and role (no phone, level or permissions)."""
    return by_name(t.users.select("id", "name", "email", "role"))


def province_list(t: Tables) -> DataFrame:
    """Provinces by name."""
    return by_name(t.provinces.select("id", "name"))


def normalized_email(col: Column | str) -> Column:
    """Email compared ignoring letter case and surrounding blanks."""
    return F.lower(clean(col))


def users_by_email(t: Tables, emails: DataFrame) -> DataFrame:
    """Match addresses (column ``email``) to user accounts ignoring case and
    surrounding blanks.  One row per address and matching user."""
    wanted = emails.select(normalized_email("email").alias("email")).where(F.col("email").isNotNull()).distinct()
    users = t.users.select(normalized_email("email").alias("email"), F.col("id").alias("user_id"), "name", "role")
    return wanted.join(users, "email", "inner").select("email", "user_id", "name", "role")
