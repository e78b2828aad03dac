"""How much of each product will be sold in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import utc_month_start
from millstone.operators.aggregates import REVENUE
from millstone.operators.maintenance.common import keep
from millstone.sources.tables import Tables

HORIZON = 3  # months


def monthly_quantities(t: Tables) -> DataFrame:
    """Quantity by product and month, returns included."""
    return t.sales.groupBy("product_id", utc_month_start("created_at").alias("month")).agg(
        F.sum("quantity").cast(REVENUE).alias("quantity"))


def forecast(products: DataFrame, monthly: DataFrame, start: dt.date) -> DataFrame:
    """Expected quantity of every product in the three months from ``start``, from the months before.

    All products together give the season and the growth: a month is expected to bring what
    the same month brought a year earlier, times the growth from the year before last to the last
    one.  Each product takes its share of the last year's quantity.  Products with no sales, or with more
    returns than sales, are expected to sell nothing.
    """
    begins = F.lit(start)
    past = monthly.where(F.col("month") < begins)
    last_year = F.col("month") >= F.add_months(begins, -12)
    year_before = ~last_year & (F.col("month") >= F.add_months(begins, -24))

    def quantity(when: Column) -> Column:
        return F.greatest(F.coalesce(F.sum(F.when(when, F.col("quantity").cast("double"))), F.lit(0.0)), F.lit(0.0))

    months = [F.struct(F.add_months(begins, i).alias("month"), quantity(F.col("month") == F.add_months(begins, i - 12)).alias("then"))
              for i in range(HORIZON)]
    season = past.agg(quantity(last_year).alias("last"), quantity(year_before).alias("before"), F.array(*months).alias("months"))
    growth = F.when(F.col("before") > 0, F.col("last") / F.col("before")).otherwise(F.lit(1.0))
    season = season.select("last", growth.alias("growth"), F.explode("months").alias("m"))  # one row for each month
    own = past.groupBy("product_id").agg(quantity(last_year).alias("own"))
    share = F.when(F.col("last") > 0, F.coalesce("own", F.lit(0.0)) / F.col("last")).otherwise(F.lit(0.0))
    grid = products.select(F.col("id").alias("product_id"), F.explode(F.array(*[F.add_months(begins, i) for i in range(HORIZON)])).alias("month"))
    return (grid.join(F.broadcast(season.select(F.col("m.month").alias("month"), "last", (F.col("m.then") * F.col("growth")).alias("all"))), "month")
            .join(own, "product_id", "left").select("product_id", "month", (share * F.col("all")).alias("forecast")))


def demand_forecast(t: Tables, today: dt.date, materialize=None) -> DataFrame:
    """Forecasts for the three months from ``today``, the first of a month, and a backtest on the three before.

    ``actual`` is what the backtest's months brought; their forecasts know no later sales.
    """
    monthly = keep(monthly_quantities(t), materialize)
    earlier = (today - dt.timedelta(days=28 * HORIZON)).replace(day=1)
    tested = forecast(t.products, monthly, earlier).join(monthly, ["product_id", "month"], "left").select(
        "product_id", "month", "forecast", F.coalesce("quantity", F.lit(0)).cast(REVENUE).alias("actual"))
    return tested.unionByName(forecast(t.products, monthly, today).withColumn("actual", F.lit(None).cast(REVENUE)))
