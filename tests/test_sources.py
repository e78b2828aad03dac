"""Scans with declared schemas in each format, and the run-folder sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millstone.schema import SCHEMAS
from millstone.sources import sinks
from millstone.sources.tables import Tables, load_table


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_declared_schema_round_trip(spark, small_dir, fmt):
    original = Tables(spark, small_dir).products
    folder = tempfile.mkdtemp(prefix=f"fmt-{fmt}-")
    path = os.path.join(folder, f"products.{fmt}")
    writer = original.write.format(fmt)
    if fmt == "csv":
        writer = writer.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    writer.save(path)
    back = load_table(spark, path, "products", fmt)
    assert back.schema == SCHEMAS["products"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))


def test_customers_survive_csv_exactly(spark, small_dir):
    customers = Tables(spark, small_dir).customers
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "customers.csv")
    sinks.write_csv(customers, path)
    expected = sorted(map(tuple, customers.collect()), key=repr)
    assert any("" in row for row in expected) and any("\n" in (row[7] or "") for row in expected)
    assert sorted(map(tuple, load_table(spark, path, "customers", "csv").collect()), key=repr) == expected
    assert sorted(map(tuple, sinks.read_csv(spark, path, customers.schema).collect()), key=repr) == expected


def test_rerun_replaces_without_deleting(spark):
    first = sinks.new_run(spark, "sink-test")
    spark.range(3).write.parquet(f"{first}/t")
    sinks.commit(spark, first)
    second = sinks.new_run(spark, "sink-test")
    spark.range(5).write.parquet(f"{second}/t")
    unfinished = sinks.new_run(spark, "sink-test")
    spark.range(7).write.parquet(f"{unfinished}/t")   # never committed
    sinks.commit(spark, second)
    latest = sinks.latest_committed(spark, "sink-test")
    assert latest == second
    assert spark.read.parquet(f"{latest}/t").count() == 5
    assert spark.read.parquet(f"{first}/t").count() == 3   # earlier output is kept


def test_sales_collapse_ignores_file_splitting(spark, small_dir):
    t = Tables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="split-")
    t.sale_records.repartition(13).write.parquet(os.path.join(folder, "sale_records.parquet"))
    split = Tables(spark, folder)
    assert sorted(map(tuple, split.sales.collect())) == sorted(map(tuple, t.sales.collect()))


def test_work_behind_a_single_file_stays_in_its_own_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    path = tempfile.mkdtemp(prefix="single-") + "/rows"
    sinks.write_parquet(sinks.in_one_file(spark.range(0, 8, 1, 8).select(task("id").alias("task"))), path)
    rows = spark.read.parquet(path)
    assert len(rows.inputFiles()) == 1 and rows.distinct().count() == 8
