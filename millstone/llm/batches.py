"""Bounded Arrow batches and whole-table reads for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millstone.sources.sinks import new_run, write_parquet

# Arrow batches are counted in rows, whatever their size.  With texts of up to
# some hundred kilobytes this many rows stay within a Python worker's memory.
ROWS_PER_BATCH = 256


def bound_batches(spark: SparkSession) -> None:
    """Python workers of this session get their rows in small batches from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole table of ``data_dir``, for use in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` as a table in the shared folder, so that lost executors cost nothing."""
    path = new_run(frame.sparkSession, job)
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
