"""The sales report's totals for many periods and groups, from stored monthly results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import day_range, month_bounds, round_half_up_mean, utc_month_start
from millstone.operators.aggregates import REVENUE
from millstone.sources.tables import Tables, collapse_deliveries

RESULTS = "month date, customer_id bigint, sales_channel string, revenue decimal(22,2), orders bigint, products array<bigint>"
GROUPS = ["province_id", "sales_channel", "customer_type"]


def monthly_results(sales: DataFrame) -> DataFrame:
    """Revenue, orders and the products sold per month, customer and channel.

    Customers stay apart, so that results follow one who moves.  A set of products is never
    larger than the catalog, however much a customer buys.
    """
    return sales.groupBy(utc_month_start("created_at").alias("month"), "customer_id", "sales_channel").agg(
        F.sum("total_price").cast(REVENUE).alias("revenue"), F.count("*").alias("orders"),
        F.collect_set("product_id").alias("products"))


def month_states(sale_records: DataFrame) -> DataFrame:
    """``month`` and a digest of what its results depend on, to tell which months changed."""
    row = F.xxhash64("id", "created_at", "customer_id", "product_id", "sales_channel", "total_price").cast("decimal(20,0)")
    return sale_records.groupBy(utc_month_start("created_at").alias("month")).agg(
        F.concat_ws(" ", F.count("*"), F.sum(row)).alias("state"))


def whole_months(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the first whole month from ``start`` on, and the day after the last one until ``end``."""
    first = start if start.day == 1 else month_bounds(start)[1] + dt.timedelta(days=1)
    return first, max(first, (end + dt.timedelta(days=1)).replace(day=1))


def edge_results(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Results of the days from ``start`` through ``end`` that belong to no whole month, from single sales."""
    first, after = whole_months(start, end)
    before = day_range("created_at", start, min(end, first - dt.timedelta(days=1)))
    rest = day_range("created_at", max(start, after), end)
    return monthly_results(collapse_deliveries(t.sale_records.where(before | rest)))


def _periods(start: dt.date, end: dt.date) -> Column:
    """The periods that a month counts in; the edges of the span count in the span only."""
    def period(name: str, first: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), first.alias("period_start"))

    first, after = whole_months(start, end)
    span = period("to_date", F.lit(start))
    calendar = [period(name, F.trunc("month", name)) for name in ("month", "quarter", "year")]
    inside = (F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(after))
    return F.when(F.col("edge"), F.array(span)).when(inside, F.array(*calendar, span)).otherwise(F.array(*calendar))


def report_book(t: Tables, results: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Report totals for each month, quarter and year, and for the days ``start`` through ``end``.

    There is a row for every period and combination of province, channel and customer type with
    sales; null stands for all values of a group.  ``results`` are the :func:`monthly_results` of all
    sales; single sales are read only for the days of the span outside whole months.
    Customers' provinces and types, and the products that count as active, are those of ``t``.
    """
    provinces = t.provinces.select(F.col("id").alias("province_id"))
    customers = t.customers.select(F.col("id").alias("customer_id"), "customer_type", "province_id")
    known = customers.join(provinces.withColumn("known", F.lit(True)), "province_id", "left").select(
        "customer_id", "customer_type", F.when(F.col("known"), F.col("province_id")).alias("province_id"))
    edges = edge_results(t, start, end).withColumn("edge", F.lit(True))
    lines = results.withColumn("edge", F.lit(False)).unionByName(edges).join(known, "customer_id")

    cell = ["month", "edge", *GROUPS]
    sums = lines.groupBy(*cell).agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    active = t.products.where("is_active").select(F.col("id").alias("product_id"))
    sold = lines.select(*cell, F.explode("products").alias("product_id")).join(active, "product_id", "left_semi")
    # Bitmaps of products, 32,768 to a block, can be united without counting a product twice.
    products = sold.groupBy(*cell, F.bitmap_bucket_number("product_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("product_id")).alias("products"))

    # From here on sizes depend on months and groups, no longer on sales or customers.
    cells = sums.unionByName(products, allowMissingColumns=True).select("*", F.explode(_periods(start, end)).alias("p"))
    for group in GROUPS:
        either = F.array_distinct(F.array(F.lit(None), F.col(group)))
        cells = cells.withColumn(group, F.explode(either))
    key = ["period", "period_start", *GROUPS]
    blocks = cells.select("*", "p.*").groupBy(*key, "block").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
        F.bitmap_count(F.bitmap_or_agg("products")).alias("products"))
    totals = blocks.groupBy(*key).agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"), F.sum("orders").alias("total_orders"),
        F.sum("products").alias("active_products"))
    return totals.select(*key, "total_revenue", "total_orders",
                         round_half_up_mean(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"), "active_products")
