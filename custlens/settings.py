"""Where a job keeps its intermediate and published data.

Both places are read from the Spark session, so the cluster decides them:
``spark.checkpoint.dir`` for lineage cuts and ``custlens.lake.root`` (or the
SQL warehouse directory) for published layers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "custlens.lake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from the warehouse if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server-side setting applies
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root of the bronze, silver and gold layers for this session."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    return (root or warehouse_dir(spark) + "/custlens").rstrip("/")


# SQL settings the jobs are designed for; applied only where the cluster has
# not chosen a value.  Adaptive execution coalesces small shuffle partitions
# and splits skewed join partitions; RocksDB keeps streaming state off-heap.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Context settings for a new application: checkpoint files are removed
# once the data they hold is no longer referenced.
RECOMMENDED_CONTEXT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_defaults(spark: SparkSession) -> None:
    """Set the recommended SQL settings that are still unset."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
