"""How likely each customer is to buy in the coming quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import utc_date
from millstone.operators.maintenance.common import keep
from millstone.sources.tables import Tables

PRIOR = 20  # customers whose worth of the overall share is mixed into each group's


def quarters_bought(t: Tables) -> DataFrame:
    """Number of sales by customer and quarter."""
    return t.sales.groupBy("customer_id", F.trunc(utc_date("created_at"), "quarter").alias("quarter")).agg(F.count("*").alias("orders"))


def before(start: dt.date, months: int = 3) -> dt.date:
    """First day of the month ``months`` before ``start``, the first of a month."""
    month = start.year * 12 + start.month - 1 - months
    return dt.date(month // 12, month % 12 + 1, 1)


def described(customers: DataFrame, bought: DataFrame, start: dt.date) -> DataFrame:
    """Customers created before ``start``: the group that they are in at that time, and whether they bought in the quarter.

    Groups are made of the years as a customer and the sales of the year before.
    """
    quarter = F.col("quarter")
    past = (quarter >= F.lit(before(start, 12))) & (quarter < F.lit(start))

    def orders(when: Column) -> Column:
        return F.sum(F.when(when, F.col("orders")).otherwise(0))

    sales = bought.groupBy("customer_id").agg(orders(past).alias("past"), (orders(quarter == F.lit(start)) > 0).alias("bought"))
    joined = customers.select(F.col("id").alias("customer_id"), utc_date("created_at").alias("since")).where(F.col("since") < F.lit(start))
    years = F.least(F.floor(F.datediff(F.lit(start), "since") / 365), F.lit(2))
    return joined.join(sales, "customer_id", "left").select(
        "customer_id", years.alias("years"), F.least(F.floor(F.coalesce("past", F.lit(0)) / 3), F.lit(4)).alias("level"),
        F.coalesce("bought", F.lit(False)).alias("bought"))


def chances(customers: DataFrame, bought: DataFrame, start: dt.date) -> DataFrame:
    """``probability`` of a sale in the quarter from ``start``, learned from the quarter before it.

    It is the share of a customer's group that bought then.  Small groups lean towards the share of all
    customers; without any customers to learn from it is a half.
    """
    learned = described(customers, bought, before(start)).groupBy("years", "level").agg(
        F.count("*").alias("members"), F.count_if("bought").alias("buyers"))
    overall = F.coalesce(learned.agg(F.sum("buyers") / F.sum("members")).scalar(), F.lit(0.5))
    share = (F.coalesce("buyers", F.lit(0)) + PRIOR * overall) / (F.coalesce("members", F.lit(0)) + PRIOR)
    return (described(customers, bought, start).join(F.broadcast(learned), ["years", "level"], "left")  # at most 15 groups
            .select("customer_id", F.lit(start).alias("quarter"), share.alias("probability"), "bought"))


def returning_customers(t: Tables, start: dt.date, materialize=None) -> DataFrame:
    """Chances for the quarter from ``start`` and, as a backtest, for the one before it.

    ``bought`` says what came of the backtest; its chances know no later sales.
    """
    bought = keep(quarters_bought(t), materialize)
    coming = chances(t.customers, bought, start).withColumn("bought", F.lit(None).cast("boolean"))
    return chances(t.customers, bought, before(start)).unionByName(coming)
