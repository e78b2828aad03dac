"""Scans of the sales model with its declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millstone.schema import SCHEMAS
from millstone.sources.sinks import CSV_READING


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table inside a data folder: ``<dir>/<name>.<fmt>``."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema (Parquet, CSV or JSON).

    The schema is never inferred, so a file with an unexpected column type
    fails at read time instead of silently changing results.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READING)
    return reader.load(path)


def collapse_deliveries(sale_records: DataFrame) -> DataFrame:
    """One row per sale id.

    Overlapping pulls deliver some rows again, identical in every column, so
    keeping any one row per id is exact.  The shuffle is on ``id``, which is
    near-unique, so it stays balanced even when one customer or agent holds a
    large share of the lines; map-side partial aggregation already drops
    copies that share a partition.
    """
    return sale_records.dropDuplicates(["id"])


class Tables:
    """The eight-table sales model read from one data folder.

    Each property is a lazy scan; nothing runs until an action.  ``sales`` is
    the extract with repeated deliveries collapsed, which is what every
    report reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        # Highest id ever given, by table, where more than the rows themselves knows it.
        self.highest: dict[str, int] = {}

    def known(self, name: str) -> DataFrame:
        """The rows of a table that requests may name by id."""
        return getattr(self, name)

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, table_path(self.data_dir, name, self.fmt), name, self.fmt)

    @cached_property
    def provinces(self) -> DataFrame:
        return self.load("provinces")

    @cached_property
    def cities(self) -> DataFrame:
        return self.load("cities")

    @cached_property
    def towns(self) -> DataFrame:
        return self.load("towns")

    @cached_property
    def users(self) -> DataFrame:
        return self.load("users")

    @cached_property
    def sales_agents(self) -> DataFrame:
        return self.load("sales_agents")

    @cached_property
    def products(self) -> DataFrame:
        return self.load("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.load("customers")

    @cached_property
    def sale_records(self) -> DataFrame:
        return self.load("sale_records")

    @cached_property
    def sales(self) -> DataFrame:
        return collapse_deliveries(self.sale_records).drop("extracted_at")

    @cached_property
    def sale_requests(self) -> DataFrame:
        return self.load("sale_requests")

    @cached_property
    def customer_requests(self) -> DataFrame:
        return self.load("customer_requests")

    @cached_property
    def product_requests(self) -> DataFrame:
        return self.load("product_requests")

    @cached_property
    def agent_requests(self) -> DataFrame:
        return self.load("agent_requests")
