"""Totals that follow a stream of requests equal those over the sales after the whole batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millstone.functions.calendar import utc_date
from millstone.operators.aggregates import REVENUE, is_pending, money_sum
from millstone.operators.maintenance.sales import apply_sale_requests
from millstone.plans.defaults import BATCH_TIME
from millstone.plans.live import live_dashboard
from millstone.plans.maintenance import checkpointed
from millstone.sources.tables import Tables


def totals_after_the_batch(t):
    change = apply_sale_requests(t, t.sale_requests, BATCH_TIME, checkpointed)
    submitted = change.outcomes.where("action = 'add'").select("id", "seq").join(t.sale_requests, "seq").select("id", "submitted_at")
    sales = change.tables["sales"].join(submitted, "id", "left").withColumn("day", utc_date(F.coalesce("submitted_at", "created_at")))
    return sales.groupBy("day", "sales_channel").agg(
        F.count("*"), F.sum("total_price").cast(REVENUE), money_sum(F.when(is_pending(), F.col("total_price"))))


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_totals_in_any_order_and_after_restarts(spark, data_root, source):
    source = os.path.join(data_root, source)
    folder = tempfile.mkdtemp(prefix="requests-")
    for name in ("sale_records", "customers", "products", "sales_agents"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    requests = Tables(spark, source).sale_requests
    # Later requests come first: five files in falling order, two of them after a stop.
    staged = tempfile.mkdtemp(prefix="staged-")
    requests.repartitionByRange(5, F.desc("seq")).write.mode("overwrite").parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(f"{folder}/sale_requests.parquet")

    def deliver(some):
        for part in some:
            os.rename(f"{staged}/{part}", f"{folder}/sale_requests.parquet/{part}")
        return sorted(map(tuple, live_dashboard(spark, folder, max_files_per_trigger=2).collect()))

    first = deliver(parts[:3])
    found = deliver(parts[3:])
    assert first != found == deliver([])
    assert found == sorted(map(tuple, totals_after_the_batch(Tables(spark, source)).collect()))
