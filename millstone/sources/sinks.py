"""Output sinks.

Every job run writes into a fresh run folder under the shared working folder
(``spark.checkpoint.dir``) and never deletes or overwrites earlier output.
A run becomes current when its ``_COMMITTED`` marker is written, which
happens only after all of its tables are written; readers take the newest
committed run.  A rerun therefore replaces what readers see instead of
adding to it, and a run that fails half-way is never adopted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.session import checkpoint_root

# CSV text is written and read as stored: surrounding blanks and line breaks stay.
_CSV = {"header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Null is written as nothing and empty text as two quotes.
CSV_WRITING = _CSV | {"nullValue": "", "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# The reader gives fields with nothing in them the null value, so that has to differ from empty text.
CSV_READING = _CSV | {"nullValue": "\x01null", "emptyValue": "", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]"}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def job_root(spark: SparkSession, job: str) -> str:
    """The folder under which ``job`` keeps its run folders."""
    return f"{checkpoint_root(spark).rstrip('/')}/millstone/{job}"


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh, sortable run folder for ``job``; nothing is written yet."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{job_root(spark, job)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet into a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def in_one_file(rows: DataFrame) -> DataFrame:
    """A few result rows, to be written as one file.  The work behind them stays spread over its own tasks."""
    return rows.repartition(1)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON record per row, written by the executors."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON records written by :func:`write_json` with their schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, text kept as stored, into a new path."""
    df.write.mode("errorifexists").options(**CSV_WRITING).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).options(**CSV_READING).csv(path)


def commit(spark: SparkSession, run: str) -> None:
    """Mark ``run`` complete; written last, after every table of the run."""
    marker = spark.range(1).select(F.lit(run).alias("value"))
    marker.write.mode("errorifexists").text(f"{run}/_COMMITTED")


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist.  Other errors go on."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_committed(spark: SparkSession, job: str) -> str | None:
    """The newest committed run folder of ``job``, or None."""
    runs = if_written(lambda: spark.read.text(f"{job_root(spark, job)}/run-*/_COMMITTED"))
    return runs.agg(F.max("value")).first()[0] if runs is not None else None
