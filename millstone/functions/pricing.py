"""Exact sale pricing.

subtotal = quantity x unit price; tax = subtotal x rate / 100; total =
subtotal + tax.  Each amount is computed from exact (unrounded) values and
rounded to cents independently, halves away from zero, so a total can differ
from the rounded subtotal plus the rounded tax by one cent.  A missing rate is
zero.  All arithmetic stays in decimals; a Python float would turn the
expression into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
_HUNDREDTH = Decimal("0.01")


def round_whole(amount: Column) -> Column:
    """Nearest whole number, halves toward +inf (-2.5 gives -2), as bigint."""
    return F.floor(amount + F.lit(Decimal("0.5"))).cast("bigint")


def exact_amounts(quantity: Column, unit_price: Column, rate: Column) -> tuple[Column, Column, Column]:
    """Unrounded subtotal, tax and total (decimal(21,4), (30,8), (31,8))."""
    subtotal = quantity * unit_price
    tax = subtotal * F.coalesce(rate, F.lit(Decimal("0.00")).cast("decimal(5,2)")) * F.lit(_HUNDREDTH)
    return subtotal, tax, subtotal + tax


def to_cents(amount: Column) -> Column:
    """Round half away from zero to cents; null when the amount overflows
    ``decimal(12,2)``."""
    return F.round(amount, 2).try_cast(MONEY)


def priced(quantity: Column, unit_price: Column, rate: Column) -> dict[str, Column]:
    """The three stored amounts, each rounded to cents from exact values."""
    subtotal, tax, total = exact_amounts(quantity, unit_price, rate)
    return {"subtotal": to_cents(subtotal), "tax_amount": to_cents(tax), "total_price": to_cents(total)}
