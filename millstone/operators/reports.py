"""Filtered sales reports.

Every report reads the same base: sales (one row per id) whose customer
exists, narrowed by a :class:`SalesFilter`.  Instead of joining every sale
line to its customer, sales are first aggregated per customer and per
breakdown key, and only those partial sums meet the customer table.  That
shrinks the join input by orders of magnitude and removes the skew of a
customer who holds a large share of all lines: after the partial aggregate
that customer is a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import month_key, round_half_up_mean
from millstone.operators.aggregates import REVENUE, UNITS, count0, money_sum
from millstone.operators.filters import NO_FILTER, SalesFilter, scoped_customers, scoped_records, scoped_sales
from millstone.sources.tables import Tables

SALE_KEYS = {
    "month": lambda: month_key("created_at"),
    "payment_type": lambda: F.col("payment_type"),
    "product_id": lambda: F.col("product_id"),
    "sales_channel": lambda: F.col("sales_channel"),
}


class ReportBase:
    """Partial sums of the report base per customer and sale-level keys.

    ``lines`` has one row per (customer, key values) with ``revenue``,
    ``orders`` and ``units``, joined to the customer's type (and province
    name when asked).  Every breakdown is a small re-aggregation of it, so a
    document built from several breakdowns shares one scan and one join.
    """

    def __init__(self, t: Tables, f: SalesFilter = NO_FILTER, sale_keys: tuple[str, ...] = (),
                 with_province_name: bool = False):
        self.t = t
        self.f = f
        sales = scoped_sales(t, f)
        keys = [F.col("customer_id")] + [SALE_KEYS[k]().alias(k) for k in sale_keys]
        partial = sales.groupBy(*keys).agg(
            F.sum("total_price").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
        )
        customers = scoped_customers(t, f, with_province_name).withColumnRenamed("id", "customer_id")
        self.lines = partial.join(customers, "customer_id", "inner")

    def totals(self) -> DataFrame:
        """One row: total_revenue, total_orders (0 on an empty base)."""
        return self.lines.agg(
            money_sum("revenue").alias("total_revenue"),
            count0("orders").alias("total_orders"),
        )

    def by(self, *keys: str) -> DataFrame:
        """revenue, orders and units_sold per key values present in the base."""
        return self.lines.groupBy(*keys).agg(
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("units").cast(UNITS).alias("units_sold"),
        )


def report_totals(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """total_revenue, total_orders and avg_order_value in one pass."""
    base = ReportBase(t, f).lines.agg(
        F.sum("revenue").alias("rev"), F.sum("orders").alias("n"))
    return base.select(
        F.coalesce(F.col("rev"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        round_half_up_mean(F.coalesce(F.col("rev"), F.lit(0)), F.coalesce(F.col("n"), F.lit(0)))
        .alias("avg_order_value"),
    )


def report_revenue(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue of the sales matching ``f``."""
    return ReportBase(t, f).totals().select("total_revenue")


def report_orders(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Number of sales matching ``f``."""
    return ReportBase(t, f).totals().select("total_orders")


def avg_order_value(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Mean sale total under ``f``, rounded to a whole number (halves up)."""
    return report_totals(t, f).select("avg_order_value")


def active_products_sold(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Distinct products sold in the base that are active in the catalog now.

    Repeated deliveries name the same products, so the extract is read as it is.
    """
    sold = scoped_records(t, f).select("customer_id", "product_id").distinct()
    customers = scoped_customers(t, f).select(F.col("id").alias("customer_id"))
    active = t.products.where("is_active").select(F.col("id").alias("product_id"))
    return (sold.join(customers, "customer_id", "left_semi").select("product_id").distinct()
            .join(active, "product_id", "left_semi").agg(F.count(F.lit(1)).alias("active_products")))


def _monthly(base: ReportBase) -> DataFrame:
    return base.by("month").select("month", "revenue").orderBy("month")


def monthly_trend(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue per UTC month ``yyyy-MM``, ascending; empty months absent."""
    return _monthly(ReportBase(t, f, ("month",)))


def _payment_methods(base: ReportBase) -> DataFrame:
    return base.by("payment_type").select(F.col("payment_type").alias("type"), F.col("revenue").alias("amount"))


def payment_methods(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue per payment type under ``f``."""
    return _payment_methods(ReportBase(t, f, ("payment_type",)))


def _customer_types(base: ReportBase) -> DataFrame:
    return base.by("customer_type").select(F.col("customer_type").alias("type"), "revenue")


def customer_type_revenue(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue per customer type with base sales; types without them are absent."""
    return _customer_types(ReportBase(t, f))


def _regions(base: ReportBase) -> DataFrame:
    return (base.lines.where(F.col("province_name").isNotNull())
            .groupBy("province_id", "province_name")
            .agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                 F.sum("orders").cast("bigint").alias("orders"))
            .select(F.col("province_name").alias("name"), "revenue", "orders")
            .orderBy(F.desc("revenue"), F.asc("name")))


def regional_performance(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue and orders per province, highest revenue first.

    The region of a sale is its customer's current province; sales whose
    customer has no known province are left out.
    """
    return _regions(ReportBase(t, f, with_province_name=True))


def _top_products(base: ReportBase, k: int) -> DataFrame:
    products = base.t.products.select(F.col("id").alias("product_id"), "name")
    return (base.by("product_id").join(products, "product_id", "inner")
            .orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
            .select("product_id", "name", "units_sold", "revenue"))


def top_products(t: Tables, f: SalesFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue, grouped by product id.

    Inactive products count; products sharing a name stay separate; lines of
    unknown products are left out; ties go to the lower id.
    """
    return _top_products(ReportBase(t, f, ("product_id",)), k)


def payment_summary(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Sales count, revenue, amount paid upfront (cash, bank transfer) and on credit.

    Payment status is ignored; cheques count in revenue only.
    """
    base = ReportBase(t, f, ("payment_type",)).lines
    return base.agg(
        count0("orders").alias("total_sales"),
        money_sum("revenue").alias("total_revenue"),
        money_sum(F.when(F.col("payment_type").isin("cash", "bank_transfer"), F.col("revenue")))
        .alias("paid_upfront_amount"),
        money_sum(F.when(F.col("payment_type") == "credit", F.col("revenue"))).alias("credit_amount"),
    )


def city_performance(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Revenue and orders per customer city, with the city's own province.

    Sales whose customer has a null or unknown city are dropped; cities that
    share a name stay separate.
    """
    sales = scoped_sales(t, f)
    partial = sales.groupBy("customer_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    customers = scoped_customers(t, f, columns=("city_id",)).withColumnRenamed("id", "customer_id")
    cities = t.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"),
                             F.col("province_id").alias("city_province_id"))
    provinces = t.provinces.select(F.col("id").alias("city_province_id"), F.col("name").alias("province_name"))
    return (partial.join(customers, "customer_id", "inner")
            .join(cities, "city_id", "inner")
            .groupBy("city_id", "city_name", "city_province_id")
            .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
            .join(provinces, "city_province_id", "left")
            .select("city_id", "city_name", "province_name", "revenue", "orders")
            .orderBy(F.desc("revenue"), F.asc("city_id")))


def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue over all sales; ties to the lower id."""
    partial = t.sales.groupBy("customer_id").agg(
        F.sum("total_price").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    customers = t.customers.select(F.col("id").alias("customer_id"), "full_name", "customer_type")
    return (partial.join(customers, "customer_id", "inner")
            .orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
            .select("customer_id", "full_name", "customer_type", "orders", "revenue"))


def report_document(t: Tables, f: SalesFilter = NO_FILTER, k: int = 5) -> DataFrame:
    """The whole filtered report as one row with nested breakdowns.

    One pipeline: the per-customer partial sums of :class:`ReportBase` are
    fanned out into (kind, key) rows - the grand total, each month, payment
    type, customer type, province and product - and summed in a single
    aggregate whose result is tiny.  One final aggregate folds those rows
    into the record.  Every array is bounded by a fixed-size domain (months
    in range, payment types, customer types, provinces, catalog products),
    and the base is scanned once.
    """
    base = ReportBase(t, f, ("month", "payment_type", "product_id"), with_province_name=True)

    def fan(kind: str, key_str=None, key_id=None, keep=None) -> F.Column:
        row = F.struct(F.lit(kind).alias("kind"),
                       (key_str if key_str is not None else F.lit(None).cast("string")).alias("k_str"),
                       (key_id if key_id is not None else F.lit(None).cast("bigint")).alias("k_id"))
        return row if keep is None else F.when(keep, row)

    fanned = base.lines.select(
        "revenue", "orders", "units",
        F.explode(F.array_compact(F.array(
            fan("total"), fan("month", F.col("month")), fan("payment", F.col("payment_type")),
            fan("ctype", F.col("customer_type")),
            fan("province", F.col("province_name"), F.col("province_id"), F.col("province_name").isNotNull()),
            fan("product", key_id=F.col("product_id"))))).alias("g"))
    grouped = fanned.groupBy("g.kind", "g.k_str", "g.k_id").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast(UNITS).alias("units_sold"))
    catalog = t.products.select(F.col("id").alias("k_id"), F.col("name").alias("product_name"),
                                F.col("is_active").alias("product_active"), F.lit(True).alias("product_known"))
    rows = grouped.join(catalog, "k_id", "left")
    kind = F.col("kind")
    is_product = (kind == "product") & F.coalesce(F.col("product_known"), F.lit(False))

    def collected(cond, *fields):
        return F.sort_array(F.collect_list(F.when(cond, F.struct(*fields))))

    total = F.coalesce(F.sum(F.when(kind == "total", F.col("revenue"))), F.lit(0)).cast(REVENUE)
    count = F.coalesce(F.sum(F.when(kind == "total", F.col("orders"))), F.lit(0)).cast("bigint")
    doc = rows.agg(
        total.alias("total_revenue"), count.alias("total_orders"),
        round_half_up_mean(total, count).alias("avg_order_value"),
        F.count_if(is_product & F.coalesce(F.col("product_active"), F.lit(False))).cast("bigint")
        .alias("active_products"),
        collected(kind == "month", F.col("k_str").alias("month"), "revenue").alias("monthly"),
        collected(kind == "payment", F.col("k_str").alias("type"), F.col("revenue").alias("amount"))
        .alias("payment_methods"),
        collected(kind == "ctype", F.col("k_str").alias("type"), "revenue").alias("customer_types"),
        collected(kind == "province", (-F.col("revenue")).alias("o"), F.col("k_str").alias("name"), "revenue",
                  "orders").alias("regions"),
        collected(is_product, (-F.col("revenue")).alias("o"), F.col("k_id").alias("product_id"),
                  F.col("product_name").alias("name"), "units_sold", "revenue").alias("top_products"))
    return doc.select(
        "total_revenue", "total_orders", "avg_order_value", "active_products", "monthly", "payment_methods",
        "customer_types",
        F.transform("regions", lambda s: F.struct(s["name"].alias("name"), s["revenue"].alias("revenue"),
                                                  s["orders"].alias("orders"))).alias("regions"),
        F.transform(F.slice("top_products", 1, k), lambda s: F.struct(
            s["product_id"].alias("product_id"), s["name"].alias("name"), s["units_sold"].alias("units_sold"),
            s["revenue"].alias("revenue"))).alias("top_products"))
