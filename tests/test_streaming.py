"""The live daily totals stream equals the batch totals, whatever the
micro-batch boundaries, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from millstone.plans import ingest
from millstone.schema import SALE_RECORDS
from millstone.sources.tables import Tables
from millstone.streaming import daily_sales


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    work = tempfile.mkdtemp(prefix="stream-")
    # Deliver the extract in pull order as eight files: range partitions on
    # extracted_at come out as part-00000 ... part-00007 in that order.
    staged = os.path.join(work, "staged")
    t.sale_records.repartitionByRange(8, "extracted_at", "id").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet"))
    assert len(files) == 8
    flat = os.path.join(work, "flat")
    os.makedirs(flat)

    def deliver(indexes):
        # The file source takes files in modification-time order, so stamp
        # them in pull order as they are delivered.
        for i in indexes:
            target = os.path.join(flat, f"sale_records_{i:02d}.parquet")
            os.rename(os.path.join(staged, files[i]), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    updates, checkpoint = os.path.join(work, "updates"), os.path.join(work, "checkpoint")

    def run_stream():
        stream = daily_sales.read_extract_stream(spark, flat, "sale_records_*.parquet", max_files_per_trigger=1)
        query = daily_sales.start_daily_totals(stream, updates, checkpoint)
        query.awaitTermination()
        return query

    deliver(range(5))
    run_stream()          # first run stops after the files present so far
    deliver(range(5, 8))
    query = run_stream()  # the restart resumes from the checkpoint
    got = daily_sales.latest_totals(spark, updates)
    assert spark.read.parquet(updates).select("batch_id").distinct().count() >= 8
    assert _rows(got) == _rows(daily_sales.batch_daily_totals(t.sales))
    assert spark.read.schema(SALE_RECORDS).parquet(flat).count() == t.sale_records.count()
    # State for days beyond the lateness allowance is dropped: far fewer keys
    # are held at the end than sales (or days) were seen.
    held = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]]
    assert held and max(held) < t.sales.count() // 4


def test_job_takes_files_folders_and_replaced_extracts(spark, tiny_dir):
    sales = Tables(spark, tiny_dir).sale_records
    for form in ("file", "folder"):
        data_dir = tempfile.mkdtemp(prefix="live-")
        target = os.path.join(data_dir, "sale_records.parquet")

        def deliver(rows, form=form, target=target):
            staged = tempfile.mkdtemp(prefix="staged-")
            rows.repartition(1 if form == "file" else 3).write.mode("overwrite").parquet(staged)
            parts = [f for f in os.listdir(staged) if f.endswith(".parquet")]
            if form == "folder":
                os.makedirs(target, exist_ok=True)
            for i, part in enumerate(parts):
                os.replace(os.path.join(staged, part), target if form == "file" else os.path.join(target, f"part-{i}.parquet"))

        for rows in (sales.where("id % 2 = 0"), sales):
            deliver(rows)
            expected = _rows(daily_sales.batch_daily_totals(rows.dropDuplicates(["id"])))
            assert _rows(ingest.live_daily_sales(spark, data_dir)) == expected
            assert _rows(ingest.live_daily_sales(spark, data_dir)) == expected  # nothing is counted again
