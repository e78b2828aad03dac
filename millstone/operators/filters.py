"""The report filter and the sale-level predicates it implies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.calendar import day_range
from millstone.sources.tables import Tables, collapse_deliveries


def _given(value: str | None) -> bool:
    return value is not None and value != ""


@dataclass(frozen=True)
class SalesFilter:
    """Report filter; every field is optional and an empty value adds no predicate.

    ``start_date``/``end_date`` bound UTC calendar days, both inclusive.
    ``region`` is a province name matched ignoring letter case (sales whose
    customer has no province then drop out).  ``sales_channel`` and
    ``customer_type`` are exact matches.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    region: str | None = None
    sales_channel: str | None = None
    customer_type: str | None = None

    def sale_predicate(self) -> Column | None:
        """Predicate on sale columns only; it is applied before repeated
        deliveries are collapsed so it reaches the Parquet scan."""
        cond = day_range("created_at", self.start_date, self.end_date)
        if _given(self.sales_channel):
            ch = F.col("sales_channel") == F.lit(self.sales_channel)
            cond = ch if cond is None else cond & ch
        return cond

    @property
    def filters_customers(self) -> bool:
        return _given(self.region) or _given(self.customer_type)


NO_FILTER = SalesFilter()


def filter_dates(df: DataFrame, start: dt.date | None, end: dt.date | None, column: str = "created_at") -> DataFrame:
    """Rows created on UTC days ``start`` through ``end``, either bound optional."""
    cond = day_range(column, start, end)
    return df if cond is None else df.where(cond)


def filter_channel(df: DataFrame, channel: str | None) -> DataFrame:
    """Sales of one channel; an empty value applies no filter."""
    return df.where(F.col("sales_channel") == F.lit(channel)) if _given(channel) else df


def filter_customer_type(df: DataFrame, customer_type: str | None) -> DataFrame:
    """Rows of one customer type; an empty value applies no filter."""
    return df.where(F.col("customer_type") == F.lit(customer_type)) if _given(customer_type) else df


def filter_region(customers_with_province: DataFrame, region: str | None, column: str = "province_name") -> DataFrame:
    """Province name equal to ``region`` ignoring letter case."""
    if not _given(region):
        return customers_with_province
    return customers_with_province.where(F.lower(F.col(column)) == F.lower(F.lit(region)))


def scoped_records(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Rows of the raw extract matching the sale-level part of ``f``, copies included."""
    cond = f.sale_predicate()
    return t.sale_records if cond is None else t.sale_records.where(cond)


def scoped_sales(t: Tables, f: SalesFilter = NO_FILTER) -> DataFrame:
    """Sales matching the sale-level part of ``f``, one row per sale id.

    Copies of a row are identical, so filtering before collapsing them gives
    the same rows while letting the date range prune Parquet row groups.
    """
    return collapse_deliveries(scoped_records(t, f)).drop("extracted_at")


def scoped_customers(t: Tables, f: SalesFilter = NO_FILTER, with_province_name: bool = False,
                     columns: tuple[str, ...] = ()) -> DataFrame:
    """Customers passing the customer-level part of ``f``: id, customer_type,
    province_id, further ``columns`` and, when asked for or filtered on, province_name."""
    c = t.customers.select("id", "customer_type", "province_id", *columns)
    c = filter_customer_type(c, f.customer_type)
    if with_province_name or _given(f.region):
        prov = t.provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
        how = "inner" if _given(f.region) else "left"
        c = c.join(prov, "province_id", how)
        c = filter_region(c, f.region)
    return c
