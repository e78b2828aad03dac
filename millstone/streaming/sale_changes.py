"""Daily sales totals that follow a stream of sale requests.

The sales that exist at the start are kept as a snapshot with the few columns that totals
need.  What becomes of a sale depends only on its latest amendment, its latest payment status
and whether it was deleted, so requests may arrive in any order.  Each micro-batch looks up
the sales it names, takes their former values out of the totals and adds the new ones.

Everything written carries its micro-batch's number and nothing is overwritten.  A batch that is
repeated after a failure reads only what earlier ones left, so it writes the same rows again, which
readers take once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstone.functions.calendar import utc_date
from millstone.operators.aggregates import REVENUE, is_pending, money_sum
from millstone.operators.maintenance.common import is_valid
from millstone.operators.maintenance.sales import judged_requests
from millstone.session import checkpoint_root
from millstone.sources import sinks
from millstone.sources.tables import Tables

SALES_PER_PART = 10_000_000  # ids in each folder of the snapshot; batches read only folders that they name
VALUES = ["day", "sales_channel", "total_price", "payment_status"]
SNAPSHOT = "id bigint, day date, sales_channel string, total_price decimal(12,2), payment_status string, part bigint"
TOTALS = "day date, sales_channel string, orders bigint, revenue decimal(22,2), pending_amount decimal(22,2), batch_id bigint"
EDITS = ("sale_id bigint, amended struct<seq: bigint, sales_channel: string, total_price: decimal(12,2)>, "
         "paid struct<seq: bigint, payment_status: string>, deleted boolean, batch_id bigint, part bigint")


def part_of(sale_id: str) -> Column:
    return F.floor(F.col(sale_id) / SALES_PER_PART)


def totals(rows: DataFrame) -> DataFrame:
    """Totals per day and channel of sale values, each counted ``times`` (-1 takes it out)."""
    return rows.groupBy("day", "sales_channel").agg(
        F.sum("times").alias("orders"), money_sum(F.col("total_price") * F.col("times")).alias("revenue"),
        money_sum(F.when(is_pending(), F.col("total_price") * F.col("times"))).alias("pending_amount"))


def write_snapshot(t: Tables, folder: str) -> None:
    """Write the sales of ``t`` and their totals, from which the stream goes on."""
    sales = t.sales.select("id", utc_date("created_at").alias("day"), *VALUES[1:], part_of("id").alias("part"))
    sinks.write_parquet(sales.hint("rebalance", "part"), f"{folder}/sales", partition_by=["part"])
    stored = t.spark.read.schema(SNAPSHOT).parquet(f"{folder}/sales")
    start = totals(stored.withColumn("times", F.lit(1))).withColumn("batch_id", F.lit(-1))
    sinks.write_parquet(sinks.in_one_file(start), f"{folder}/totals")


def edits_of(requests: DataFrame, batch_id: int) -> DataFrame:
    """What each valid request changes about the sale that it names."""
    amends, pays = F.col("action") == "amend", F.col("action").isin("amend", "status")
    return requests.where("action != 'add'").select(
        "sale_id", F.when(amends, F.struct("seq", "sales_channel", "total_price")).alias("amended"),
        F.when(pays, F.struct("seq", "payment_status")).alias("paid"), (F.col("action") == "delete").alias("deleted"),
        F.lit(batch_id).cast("bigint").alias("batch_id"), part_of("sale_id").alias("part"))


def moved_values(snapshot: DataFrame, edits: DataFrame, batch_id: int) -> DataFrame:
    """The edited sales' values before this batch (times -1) and after it (times 1); deleted sales have none."""
    def latest(name: str, seen: Column) -> Column:
        # Structs compare by their first field, the request's number.
        return F.struct(*[F.max(F.when(seen, F.col(c))).alias(c) for c in ("amended", "paid", "deleted")]).alias(name)

    per_sale = edits.groupBy(F.col("sale_id").alias("id")).agg(
        latest("before", F.col("batch_id") < batch_id), latest("after", F.lit(True)))

    def values(state: str, times: int) -> Column:
        return F.when(~F.coalesce(f"{state}.deleted", F.lit(False)), F.struct(
            "day", F.coalesce(f"{state}.amended.sales_channel", "sales_channel").alias("sales_channel"),
            F.coalesce(f"{state}.amended.total_price", "total_price").alias("total_price"),
            F.coalesce(f"{state}.paid.payment_status", "payment_status").alias("payment_status"), F.lit(times).alias("times")))

    both = F.array_compact(F.array(values("before", -1), values("after", 1)))
    return snapshot.join(per_sale, "id").select(F.explode(both).alias("v")).select("v.*")


def latest_totals(spark: SparkSession, snapshot: str, progress: str, before: int | None = None) -> DataFrame:
    """Current totals, or those before a micro-batch; days and channels without sales have 0 orders."""
    rows = spark.read.schema(TOTALS).parquet(f"{snapshot}/totals")
    updates = sinks.if_written(lambda: spark.read.schema(TOTALS).parquet(f"{progress}/totals"))
    if updates is not None:
        rows = rows.unionByName(updates if before is None else updates.where(F.col("batch_id") < before))
    sums = ["orders", "revenue", "pending_amount"]
    return (rows.groupBy("day", "sales_channel").agg(F.max_by(F.struct(*sums), "batch_id").alias("v"))
            .select("day", "sales_channel", "v.*"))


def apply_batch(t: Tables, requests: DataFrame, batch_id: int, snapshot: str, progress: str) -> None:
    """Bring the totals up to date with one micro-batch of requests."""
    spark = t.spark
    checkpoint_root(spark)
    valid = judged_requests(t, requests).where(is_valid()).join(requests.select("seq", "submitted_at"), "seq").checkpoint()
    edits_of(valid, batch_id).write.mode("append").partitionBy("part").parquet(f"{progress}/edits")
    named = valid.where("action != 'add'").select("sale_id", part_of("sale_id").alias("part"))
    parts = [r.part for r in named.select("part").distinct().collect()]  # one number for ten million sales
    edits = (spark.read.schema(EDITS).parquet(f"{progress}/edits").where(F.col("part").isin(parts))
             .where(F.col("batch_id") <= batch_id).join(named.select("sale_id").distinct(), "sale_id", "left_semi"))
    sales = spark.read.schema(SNAPSHOT).parquet(f"{snapshot}/sales").where(F.col("part").isin(parts))
    added = valid.where("action = 'add'").select(utc_date("submitted_at").alias("day"), *VALUES[1:], F.lit(1).alias("times"))
    changes = totals(added.unionByName(moved_values(sales, edits, batch_id))).withColumn("changed", F.lit(True))
    known = latest_totals(spark, snapshot, progress, batch_id).withColumn("changed", F.lit(False))
    now = known.unionByName(changes).groupBy("day", "sales_channel").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("pending_amount").cast(REVENUE).alias("pending_amount"), F.max("changed").alias("changed"))
    changed = now.where("changed").drop("changed").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    sinks.in_one_file(changed).write.mode("append").parquet(f"{progress}/totals")


def start_sale_changes(requests: DataFrame, data_dir: str, snapshot: str, progress: str) -> StreamingQuery:
    """Follow the stream of ``requests`` until all that is there has been taken in.

    References are checked against the tables of ``data_dir``.  ``progress`` keeps the stream's place.
    """
    def follow(batch: DataFrame, batch_id: int) -> None:
        apply_batch(Tables(batch.sparkSession, data_dir), batch, batch_id, snapshot, progress)

    return (requests.writeStream.foreachBatch(follow).option("checkpointLocation", f"{progress}/checkpoint")
            .trigger(availableNow=True).start())
