"""Session construction and the shared state folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. A local session may leave it unset
and gets a folder beside the warehouse; on a cluster that would be a disk of
each machine's own, so it is an error there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are rendered in UTC, adaptive query
# execution re-plans joins and coalesces partitions from runtime statistics,
# and skewed join partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # State by flight id outgrows the heap, so streams keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "tarmac",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tarmac_state"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the state root for one run of one job."""
    suffix = uuid.uuid4().hex[:12]
    return "/".join([state_root(spark), "tarmac", *parts, suffix])
