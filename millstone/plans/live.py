"""Totals that follow sale requests as they come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstone.sources import sinks
from millstone.sources.tables import Tables, table_path
from millstone.sources.versions import fingerprint
from millstone.streaming import daily_sales, sale_changes


def live_dashboard(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the sale requests that have arrived, as a stream, and return the daily totals.

    Amended sales count with their new values on their old day, and deleted ones no longer count.  Running
    again goes on where the last run stopped.  Replaced tables start anew.
    """
    job = f"live_dashboard/{fingerprint(spark, data_dir, ('sale_records', 'customers', 'products', 'sales_agents'))}"
    snapshot = sinks.latest_committed(spark, job)
    if snapshot is None:
        snapshot = sinks.new_run(spark, job)
        sale_changes.write_snapshot(Tables(spark, data_dir), snapshot)
        sinks.commit(spark, snapshot)
    files = daily_sales.source_files(spark, table_path(data_dir, "sale_requests"))
    progress = daily_sales.generation_for(spark, files, f"{snapshot}/requests")
    requests = daily_sales.table_stream(spark, data_dir, "sale_requests", files, max_files_per_trigger)
    sale_changes.start_sale_changes(requests, data_dir, snapshot, progress).awaitTermination()
    return sale_changes.latest_totals(spark, snapshot, progress).where("orders > 0")
