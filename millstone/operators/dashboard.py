"""Dashboard KPIs over all sales, with no filter.

Sales count here whether or not their customer exists, except where a
customer attribute is needed (customer types, latest sales).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import day_range, month_bounds, week_start
from millstone.operators.aggregates import REVENUE, is_pending, money_sum, one_row, zero
from millstone.operators.keys import with_existing_reference


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of total_price over all sales, tax, returns and unpaid included."""
    return sales.agg(money_sum("total_price").alias("revenue"))


def total_sales(sales: DataFrame) -> DataFrame:
    """Number of sales, each sale id counted once."""
    return sales.agg(F.count(F.lit(1)).alias("sales"))


def total_customers(customers: DataFrame) -> DataFrame:
    """Number of customers, with or without sales."""
    return customers.agg(F.count(F.lit(1)).alias("customers"))


def pending_payments(sales: DataFrame) -> DataFrame:
    """Amount and number of sales whose status is exactly ``pending``."""
    return sales.agg(
        money_sum(F.when(is_pending(), F.col("total_price"))).alias("pending_amount"),
        F.count_if(is_pending()).alias("pending_orders"),
    )


def channels_count(sales: DataFrame) -> DataFrame:
    """Exact number of distinct sales channels used, case as stored.

    Repeated deliveries don't change it, so the raw extract serves as well.
    """
    return sales.agg(F.count_distinct("sales_channel").alias("channels"))


def payment_type_totals(sales: DataFrame) -> DataFrame:
    """Revenue per payment type."""
    return (sales.where(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.sum("total_price").cast(REVENUE).alias("amount"))
            .select(F.col("payment_type").alias("type"), "amount"))


def channel_performance(sales: DataFrame) -> DataFrame:
    """Number of sales and revenue per sales channel."""
    return (sales.groupBy("sales_channel")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total_price").cast(REVENUE).alias("revenue"))
            .select(F.col("sales_channel").alias("channel"), "count", "revenue"))


def customer_type_totals(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per customer type present in customers, 0 for a type whose
    customers bought nothing.

    Sales are summed per customer before meeting the customer table, so the
    join sees one row per customer however skewed the sales are.
    """
    per_customer = sales.groupBy("customer_id").agg(F.sum("total_price").alias("spent"))
    return (customers.select(F.col("id").alias("customer_id"), "customer_type")
            .join(per_customer, "customer_id", "left")
            .groupBy("customer_type").agg(money_sum("spent").alias("revenue"))
            .select(F.col("customer_type").alias("type"), "revenue"))


def new_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers created in the UTC calendar month (and year) of ``as_of``."""
    first, last = month_bounds(as_of)
    return customers.where(day_range("created_at", first, last)).agg(
        F.count(F.lit(1)).alias("new_customers"))


def _latest_with_customer(sales: DataFrame, customers: DataFrame, k: int,
                          keys_from: DataFrame | None = None) -> DataFrame:
    """Top ``k`` sales by (created_at, id) descending among those whose customer
    exists, with the customer's name.

    Sales of unknown customers are removed by an anti join against the
    (small) set of unknown customer ids, the top ``k`` is taken per task and
    merged, and only those ``k`` rows meet the customer table for names -
    the fact table is never shuffled on customer_id.
    """
    names = customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer"))
    valid = with_existing_reference(
        sales.select("id", "customer_id", "created_at", "total_price", "payment_status"), "customer_id", customers,
        keys_from)
    top = valid.orderBy(F.desc("created_at"), F.desc("id")).limit(k)
    # ``k`` rows: a fixed bound, so they are broadcast to the customer scan.
    return F.broadcast(top).join(names, "customer_id", "inner")


def recent_sales(sales: DataFrame, customers: DataFrame, k: int = 5,
                 keys_from: DataFrame | None = None) -> DataFrame:
    """The ``k`` latest sales whose customer exists; ties by higher id.

    The customer ids in use may come from ``keys_from``, such as the raw extract
    of collapsed ``sales``.
    """
    return (_latest_with_customer(sales, customers, k, keys_from)
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("id", "customer", "total_price", "payment_status"))


def period_kpis(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders and revenue for the day, Monday-based week and month through ``as_of``.

    One pass: the scan is bounded to the widest period and each period is a
    conditional aggregate; the three rows come from ``stack``.
    """
    starts = {"day": as_of, "week": week_start(as_of), "month": as_of.replace(day=1)}
    earliest = min(starts.values())
    scoped = sales.where(day_range("created_at", earliest, as_of))
    aggs = []
    for name, start in starts.items():
        inside = day_range("created_at", start, as_of)
        aggs += [F.count_if(inside).alias(f"{name}_orders"),
                 money_sum(F.when(inside, F.col("total_price"))).alias(f"{name}_revenue")]
    wide = scoped.agg(*aggs)
    rows = ", ".join(
        f"'{name}', DATE'{start.isoformat()}', {name}_orders, {name}_revenue" for name, start in starts.items())
    return wide.selectExpr(f"stack(3, {rows}) as (period, period_start, orders, revenue)")


def agent_performance(sales: DataFrame, agents: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, revenue and pending amount per agent; zeros for agents without sales.

    Sales naming unknown agents give no row.  Commission is not computed.
    """
    per_agent = sales.groupBy(F.col("sales_agent_id").alias("agent_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").alias("revenue"),
        F.sum(F.when(is_pending(), F.col("total_price"))).alias("pending"))
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("agent_name"))
    return (agents.select(F.col("id").alias("agent_id"), "user_id")
            .join(names, "user_id", "left")
            .join(per_agent, "agent_id", "left")
            .select("agent_id", "agent_name",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", zero()).cast(REVENUE).alias("revenue"),
                    F.coalesce("pending", zero()).cast(REVENUE).alias("pending_amount")))


def dashboard_document(sales: DataFrame, customers: DataFrame, as_of: dt.date, k: int = 5,
                       keys_from: DataFrame | None = None) -> DataFrame:
    """The dashboard as one row, from two passes over sales.

    Pass one fans each sale into (kind, key) rows - the grand total, pending,
    its payment type, its channel and its customer - and sums them in one
    aggregate.  The per-customer sums meet the customer table once (a full
    join, so customers without sales count with 0 and sales of unknown
    customers still count in the totals), which also yields the customer
    count and the new customers of the month.  Pass two is the top-``k``
    latest sales, whose customer ids are checked on ``keys_from`` where given
    (:func:`recent_sales`).  Every array is bounded by a small domain.
    """
    first, last = month_bounds(as_of)

    def fan(kind: str, key_str=None, key_id=None, keep=None):
        row = F.struct(F.lit(kind).alias("kind"),
                       (key_str if key_str is not None else F.lit(None).cast("string")).alias("k_str"),
                       (key_id if key_id is not None else F.lit(None).cast("bigint")).alias("k_id"))
        return row if keep is None else F.when(keep, row)

    fanned = sales.select("total_price", F.explode(F.array_compact(F.array(
        fan("total"), fan("pending", keep=is_pending()),
        fan("payment", F.col("payment_type"), keep=F.col("payment_type").isNotNull()),
        fan("channel", F.col("sales_channel")), fan("customer", key_id=F.col("customer_id"))))).alias("g"))
    grouped = fanned.groupBy("g.kind", "g.k_str", "g.k_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue"))
    people = customers.select(
        F.col("id").alias("cust_id"), "customer_type",
        F.coalesce(day_range("created_at", first, last), F.lit(False)).alias("is_new"))
    # Non-customer rows carry a null key and pass the full join unmatched.
    joined = grouped.join(people, grouped["k_id"] == people["cust_id"], "full")
    is_cust = F.col("cust_id").isNotNull()
    rekeyed = joined.where(is_cust | (F.col("kind") != "customer")).select(
        F.when(is_cust, F.lit("ctype")).otherwise(F.col("kind")).alias("kind"),
        F.when(is_cust, F.col("customer_type")).otherwise(F.col("k_str")).alias("k_str"),
        "orders", "revenue", F.when(is_cust, F.lit(1)).alias("customers"),
        F.when(is_cust, F.col("is_new").cast("int")).alias("new"))
    rows = rekeyed.groupBy("kind", "k_str").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), zero()).cast(REVENUE).alias("revenue"),
        F.sum("customers").alias("customers"), F.sum("new").alias("new"))
    kind = F.col("kind")

    def collected(cond, *fields):
        return F.sort_array(F.collect_list(F.when(cond, F.struct(*fields))))

    headline = rows.agg(
        F.coalesce(F.sum(F.when(kind == "total", F.col("revenue"))), zero()).cast(REVENUE).alias("total_revenue"),
        F.coalesce(F.sum(F.when(kind == "total", F.col("orders"))), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum(F.when(kind == "ctype", F.col("customers"))), F.lit(0)).cast("bigint")
        .alias("total_customers"),
        F.coalesce(F.sum(F.when(kind == "pending", F.col("revenue"))), zero()).cast(REVENUE).alias("pending_amount"),
        F.coalesce(F.sum(F.when(kind == "pending", F.col("orders"))), F.lit(0)).cast("bigint")
        .alias("pending_orders"),
        F.count_if(kind == "channel").cast("bigint").alias("channels_used"),
        collected(kind == "payment", F.col("k_str").alias("type"), F.col("revenue").alias("amount"))
        .alias("payment_types"),
        collected(kind == "ctype", F.col("k_str").alias("type"), "revenue").alias("customer_types"),
        collected(kind == "channel", F.col("k_str").alias("channel"), F.col("orders").alias("count"), "revenue")
        .alias("channels"),
        F.coalesce(F.sum(F.when(kind == "ctype", F.col("new"))), F.lit(0)).cast("bigint").alias("new_customers"))
    top = _latest_with_customer(sales, customers, k, keys_from)
    latest = top.agg(F.transform(
        F.sort_array(F.collect_list(F.struct((-F.unix_micros("created_at")).alias("o1"), (-F.col("id")).alias("o2"),
                                             "id", "customer", "total_price", "payment_status"))),
        lambda s: F.struct(s["id"].alias("id"), s["customer"].alias("customer"),
                           s["total_price"].alias("total_price"), s["payment_status"].alias("payment_status"))
    ).alias("recent_sales_by_id"))
    return one_row(headline, latest).select(
        "total_revenue", "total_sales", "total_customers", "pending_amount", "pending_orders", "channels_used",
        "payment_types", "customer_types", "channels", "new_customers",
        F.col("recent_sales_by_id").alias("recent_sales"))
