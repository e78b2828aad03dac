"""Calendar helpers that do not depend on the session time zone.

Sale times are instants; days and months are UTC calendar days and months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC calendar day starts."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, computed with exact integer arithmetic."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    whole_days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def month_key(ts: Column | str) -> Column:
    """UTC calendar month as ``yyyy-MM`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def display_date(ts: Column | str) -> Column:
    """UTC calendar day as ``M/d/yyyy``, the date format of the sales export."""
    return F.date_format(utc_date(ts), "M/d/yyyy")


def calendar_columns(df, ts: str = "created_at"):
    """Add the UTC calendar views of ``ts``: day, month number, year,
    ``yyyy-MM`` month key and ``M/d/yyyy`` display date."""
    day = utc_date(ts)
    return df.withColumns({
        "day": day, "month_number": F.month(day), "year": F.year(day),
        "month": F.date_format(day, "yyyy-MM"), "display_date": F.date_format(day, "M/d/yyyy"),
    })


def day_range(ts: Column | str, start: dt.date | None, end: dt.date | None) -> Column | None:
    """Instants on UTC days ``start`` through ``end``, both inclusive.

    Written as bounds on the raw column so the predicate reaches the Parquet
    scan as a range.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = None
    if start is not None:
        cond = col >= F.lit(utc_midnight(start))
    if end is not None:
        upper = col < F.lit(utc_midnight(end + dt.timedelta(days=1)))
        cond = upper if cond is None else cond & upper
    return cond


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month holding ``day``."""
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def week_start(day: dt.date) -> dt.date:
    """The Monday on or before ``day``."""
    return day - dt.timedelta(days=day.weekday())


def round_half_up_mean(total: Column, count: Column) -> Column:
    """Mean of ``total / count`` rounded to a whole number, halves toward +inf.

    ``total`` is a cents-exact decimal.  The mean is never materialised as a
    rounded decimal: with ``c`` the total in cents and ``n`` the count, the
    answer is ``floor((2c + 100n) / 200n)``, done in exact decimals.  Zero
    when ``count`` is zero.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    num = cents * F.lit(2) + n * F.lit(100)
    den = n * F.lit(200)
    floored = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(count > 0, floored).otherwise(F.lit(0).cast("bigint"))
