"""The report book: monthly results that are kept, and the reports made from them."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from millstone.functions.calendar import day_range, month_bounds
from millstone.operators import book
from millstone.sources import sinks
from millstone.sources.tables import Tables, collapse_deliveries
from millstone.sources.versions import StoredTables, Version, commit, fingerprint, latest, write_parts

RESULTS = "monthly_results"
EXTRACT = "extract"  # the step that names the extract of the stored results


def results_job(data_dir: str) -> str:
    """Where the monthly results of a data folder are kept."""
    return f"report_book/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}"


def renew_results(spark: SparkSession, data_dir: str) -> Version:
    """Bring the stored monthly results up to date with the extract.

    An unchanged extract is not read.  Otherwise only months whose rows changed are summed anew;
    the others keep their folders.
    """
    job = results_job(data_dir)
    version, extract = latest(spark, job), fingerprint(spark, data_dir, ("sale_records",))
    if version.steps.get(EXTRACT) == extract:
        return version
    t = Tables(spark, data_dir)
    states = {str(r.month): r.state for r in book.month_states(t.sale_records).collect()}  # one row a month
    old = version.steps
    stale = [month for month in states.keys() | version.parts.get(RESULTS, {}).keys() if old.get(month) != states.get(month)]
    run = sinks.new_run(spark, job)
    if stale:
        changed = reduce(or_, [day_range("created_at", *month_bounds(dt.date.fromisoformat(month))) for month in stale])
        sales = collapse_deliveries(t.sale_records.where(changed))
        written = write_parts(book.monthly_results(sales), "month", f"{run}/{RESULTS}")
        version = version.with_parts(RESULTS, {month: [] for month in stale} | written)
    return commit(spark, run, replace(version, steps={**states, EXTRACT: extract}))


def report_book(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1),
                end: dt.date = dt.date(2024, 12, 15)) -> DataFrame:
    """Write the report totals of every period and group and return them as read back.

    Besides all months, quarters and years there is the span from ``start`` through ``end``.
    """
    t = StoredTables(spark, data_dir, renew_results(spark, data_dir))
    found = book.report_book(t, t.read(RESULTS, schema=book.RESULTS), start, end)
    run = sinks.new_run(spark, "published_book")
    sinks.write_parquet(found.coalesce(1), f"{run}/book")
    sinks.commit(spark, run)
    return spark.read.schema(found.schema).parquet(f"{run}/book")


# The same result written as DuckDB SQL over the raw tables: an independent check used by the tests.
REPORT_BOOK_SQL = """
WITH base AS (
  SELECT s.total_price, s.sales_channel, c.customer_type, v.id AS province_id, p.id AS active,
         CAST(timezone('UTC', s.created_at) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM sale_records) s JOIN customers c ON c.id = s.customer_id
  LEFT JOIN provinces v ON v.id = c.province_id LEFT JOIN products p ON p.id = s.product_id AND p.is_active),
dated AS (
  SELECT unnest(['month', 'quarter', 'year']) AS period,
         CAST(unnest([date_trunc('month', day), date_trunc('quarter', day), date_trunc('year', day)]) AS DATE) AS period_start, *
  FROM base
  UNION ALL SELECT 'to_date', DATE '2024-01-01', * FROM base WHERE day BETWEEN '2024-01-01' AND '2024-12-15')
SELECT period, period_start, province_id, sales_channel, customer_type, sum(total_price), count(*),
       CAST(floor(sum(total_price) / count(*) + 0.5) AS BIGINT), count(DISTINCT active)
FROM dated GROUP BY period, period_start, CUBE (province_id, sales_channel, customer_type)
HAVING grouping(province_id) = 1 OR province_id IS NOT NULL"""
