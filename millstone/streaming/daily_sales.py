"""Live daily totals over the sales extract read as a stream.

Rows arrive in pull order, at most 25 days after their sale, and repeated
deliveries are exact copies of earlier rows.  With a lateness allowance
above that delay the watermark never passes a first delivery, so none is
dropped, while the deduplication state for a sale lives until its day is
beyond the allowance and is then dropped with the day's totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstone.functions.calendar import utc_date
from millstone.operators.aggregates import REVENUE
from millstone.schema import SALE_RECORDS, SCHEMAS
from millstone.sources.sinks import if_written
from millstone.sources.tables import table_path


def read_extract_stream(spark: SparkSession, folder: str, file_glob: str = "sale_records*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales extract files of ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SALE_RECORDS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, files: DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``data_dir`` as a stream; ``files`` are its :func:`source_files`.

    A folder of part files is streamed itself, a single file through its parent folder.
    """
    in_parts = not files.where(F.col("path").endswith(f"/{name}.parquet")).limit(1).count()
    folder, file_glob = (table_path(data_dir, name), "*.parquet") if in_parts else (data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, change time and length of the files of a table, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def generation_for(spark: SparkSession, files: DataFrame, root: str) -> str:
    """The folder under ``root`` that keeps the stream's progress over ``files``.

    It is the newest one whose files are all still there unchanged.  If a consumed
    file was replaced or removed, its rows can't be taken out of the state any
    more, so a new folder begins.  The files are noted before the stream starts.
    """
    notes = f"{root}/files"
    schema = "generation string, path string, modificationTime timestamp, length bigint"
    known = if_written(lambda: spark.read.schema(schema).parquet(notes))
    current, new = None, files
    if known is not None:
        same = ["path", "modificationTime", "length"]
        changed = known.join(files, same, "left_anti").select("generation").distinct()
        current = known.join(changed, "generation", "left_anti").agg(F.max("generation")).first()[0]
        new = files.join(known.where(F.col("generation") == current), same, "left_anti")
    generation = current or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    new.select(F.lit(generation).alias("generation"), *files.columns).coalesce(1).write.mode("append").parquet(notes)
    return f"{root}/{generation}"


def daily_totals(records: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Running orders and revenue per UTC day and channel (update mode).

    Copies are dropped by (id, created_at) under the watermark, so a row
    delivered twice counts once; day windows are aligned to UTC midnight.
    """
    unique = records.withWatermark("created_at", lateness).dropDuplicates(["id", "created_at"])
    return (unique.groupBy(F.window("created_at", "1 day"), "sales_channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(REVENUE).alias("revenue"))
            .select(utc_date(F.col("window.start")).alias("day"), "sales_channel", "orders", "revenue"))


def start_daily_totals(records: DataFrame, updates_path: str, checkpoint: str, lateness: str = "30 days",
                       available_now: bool = True) -> StreamingQuery:
    """Run :func:`daily_totals`, appending each micro-batch's updated rows,
    tagged with the batch id, under ``updates_path``.

    The checkpoint keeps offsets and state, so a restart neither loses nor
    double-counts rows.  A batch replayed after a failure appends the same
    rows again, which :func:`latest_totals` absorbs.
    """
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_path)

    writer = (daily_totals(records, lateness).writeStream.outputMode("update")
              .foreachBatch(append_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current totals: the most recent update per day and channel."""
    schema = "day date, sales_channel string, orders bigint, revenue decimal(22,2), batch_id bigint"
    updates = if_written(lambda: spark.read.schema(schema).parquet(updates_path))
    if updates is None:  # the stream has not emitted anything yet
        updates = spark.createDataFrame([], schema)
    latest = updates.groupBy("day", "sales_channel").agg(
        F.max_by(F.struct("orders", "revenue"), "batch_id").alias("v"))
    return latest.select("day", "sales_channel", F.col("v.orders").alias("orders"),
                         F.col("v.revenue").alias("revenue"))


def batch_daily_totals(sales: DataFrame) -> DataFrame:
    """The same totals computed in batch over one row per sale id."""
    return (sales.groupBy(utc_date("created_at").alias("day"), "sales_channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(REVENUE).alias("revenue")))
