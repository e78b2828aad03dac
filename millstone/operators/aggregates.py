"""Aggregate helpers shared by the reports and the dashboard."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE = "decimal(22,2)"
UNITS = "decimal(20,2)"


def zero(type_name: str = REVENUE) -> Column:
    """A decimal zero of the given type."""
    return F.lit(Decimal(0)).cast(type_name)


def money_sum(col: Column | str, type_name: str = REVENUE) -> Column:
    """Sum of a cents column, 0 (not null) over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), zero(type_name)).cast(type_name)


def count0(col: Column | str) -> Column:
    """Sum of partial counts, 0 over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def is_pending() -> Column:
    """Awaiting payment: status exactly ``pending`` (partial and null are not)."""
    return F.coalesce(F.col("payment_status") == F.lit("pending"), F.lit(False))


def one_row(*parts):
    """Assemble one-row DataFrames with distinct columns into one row.

    The parts are stacked with ``unionByName`` (each row fills only its own
    columns) and folded with a single global aggregate, so no join between
    the parts is needed.
    """
    columns = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
