"""Parsing of web-form text into typed values.

Form fields arrive as text exactly as typed.  The rules:

* fields are trimmed of surrounding blanks; an empty result counts as omitted;
* numbers are ASCII digits with an optional leading minus and at most two
  decimals (no thousands separators, units, words or non-ASCII digits);
  a number too large for its column is unparseable too;
* ids are positive integers;
* enums match their domain ignoring letter case and are stored canonically;
* flags accept true/1 and false/0.

Every parser returns null for "omitted" *and* for "unparseable"; use
:func:`supplied` on the raw text to tell the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_ID = r"^[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean(col: Column | str) -> Column:
    """Text trimmed of surrounding whitespace; null when nothing is left."""
    trimmed = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(trimmed != F.lit(""), trimmed)


def supplied(col: Column | str) -> Column:
    """True when the field holds something other than blanks."""
    return clean(col).isNotNull()


def parse_number(col: Column | str, type_name: str) -> Column:
    """Decimal of ``type_name`` from form text, null when omitted or unparseable."""
    text = clean(col)
    return F.when(text.rlike(_NUMBER), text.try_cast(type_name))


def parse_id(col: Column | str) -> Column:
    """Positive integer id, null when omitted, unparseable, zero or too large."""
    text = clean(col)
    value = F.when(text.rlike(_ID), text.try_cast("bigint"))
    return F.when(value > 0, value)


def parse_enum(col: Column | str, domain: tuple[str, ...]) -> Column:
    """Canonical spelling of an enum value matched ignoring case, else null."""
    key = F.lower(clean(col))
    out = None
    for value in domain:
        branch_cond = key == F.lit(value.lower())
        out = F.when(branch_cond, F.lit(value)) if out is None else out.when(branch_cond, F.lit(value))
    return out


def parse_flag(col: Column | str) -> Column:
    """true/1 as True, false/0 as False (any case), else null."""
    key = F.lower(clean(col))
    return F.when(key.isin("true", "1"), F.lit(True)).when(key.isin("false", "0"), F.lit(False))


def errors_array(checks: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the failed checks.

    ``checks`` pairs a field name with a condition that is true when the
    field fails; a null condition counts as a failure.
    """
    flags = [F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for name, bad in checks]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))
