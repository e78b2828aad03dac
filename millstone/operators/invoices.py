"""Monthly invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import utc_month_start
from millstone.functions.parsing import clean
from millstone.operators.aggregates import REVENUE, is_pending, zero
from millstone.sources.tables import Tables

LINE = ("id", "created_at", "product_name", "quantity", "price_per_unit", "tax_rate", "total_price")


def monthly_invoices(t: Tables) -> DataFrame:
    """One invoice per existing customer and UTC month with sales, its lines oldest first.

    ``send_to`` is the WhatsApp number, or else the contact.  Stored tax can be stale, so
    ``total_tax`` is computed from the lines, added up exactly and rounded to cents once.
    """
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    lines = t.sales.join(products, "product_id", "left").withColumn("month", utc_month_start("created_at"))
    # The rates are percents, so whole numbers of this sum are cents.
    percents = F.col("quantity") * F.col("price_per_unit") * F.coalesce("tax_rate", F.lit(0).cast("decimal(5,2)"))
    sums = lines.groupBy("customer_id", "month").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "id", *[c for c in LINE if c not in ("id", "created_at")]))).alias("lines"),
        (F.round(F.sum(percents), 0) * F.lit(Decimal("0.01"))).cast(REVENUE).alias("total_tax"),
        F.sum("total_price").cast(REVENUE).alias("total_amount"),
        F.coalesce(F.sum(F.when(is_pending(), F.col("total_price"))), zero()).cast(REVENUE).alias("pending_amount"))
    customers = t.customers.select(
        F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"),
        F.coalesce(clean("whatsapp"), F.regexp_replace("contact", r"^\s+|\s+$", "")).alias("send_to"))
    return sums.join(customers, "customer_id").select(
        "customer_id", "month", "customer_name", "send_to",
        F.transform("lines", lambda s: F.struct(*[s[c].alias(c) for c in LINE])).alias("lines"),
        "total_tax", "total_amount", "pending_amount")
