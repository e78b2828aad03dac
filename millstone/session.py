"""Session settings and the shared working folder.

Jobs never assume a machine-local folder on a cluster: outputs and lineage
cuts go under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# SQL settings the jobs rely on.  Adaptive execution splits skewed join
# partitions (one customer may hold a large share of all sales) and coalesces
# small shuffle partitions; UTC keeps calendar rendering stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (deduplication keys, daily totals) kept in RocksDB
    # rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "millstone", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs and stream progress stand under the setting's own value, where the
    next application finds them.  (Spark's lineage cuts go into a folder of their
    own for each application.)  When the setting is missing and Spark runs in local
    mode, a fresh private folder is created and registered; on a cluster a missing
    setting is an error, since a machine-local folder would not be visible to
    executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="millstone-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
