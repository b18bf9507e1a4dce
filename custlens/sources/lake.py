"""Layered outputs: bronze snapshots, silver and gold tables.

Every layer lives under one root (any URI Spark can write).  A table is a
Parquet directory ``<root>/<layer>/<table>`` and is replaced whole on each
write.  Timestamps are written at microsecond precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


# Partition column of tables laid out by key hash (see custlens.plans.upsert);
# readers drop it, so such a table reads like any other.
BUCKET_COLUMN = "key_bucket"


_TIMESTAMPS = "spark.sql.parquet.outputTimestampType"
_writes = {"lock": Lock(), "running": 0, "before": ""}


@contextmanager
def microsecond_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps as microseconds.

    The setting belongs to the session, which parallel writes share: the first
    one sets it and the last one to finish restores it.
    """
    with _writes["lock"]:
        if not _writes["running"]:
            _writes["before"] = spark.conf.get(_TIMESTAMPS)
            spark.conf.set(_TIMESTAMPS, "TIMESTAMP_MICROS")
        _writes["running"] += 1
    try:
        yield
    finally:
        with _writes["lock"]:
            _writes["running"] -= 1
            if not _writes["running"]:
                spark.conf.set(_TIMESTAMPS, _writes["before"])


def write_snapshot(
    df: DataFrame, root: str, layer: str, table: str, partition_by: str | None = None
) -> str:
    """Replace ``<root>/<layer>/<table>`` with ``df``; returns the path.

    With ``partition_by``, only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others are kept.
    """
    path = layer_path(root, layer, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    with microsecond_timestamps(df.sparkSession):
        writer.parquet(path)
    return path


def publish_table(df: DataFrame, root: str, layer: str, table: str) -> DataFrame:
    """Replace a layer table and return it read back from storage."""
    path = write_snapshot(df, root, layer, table)
    return df.sparkSession.read.parquet(path)


def read_layer_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, table)).drop(BUCKET_COLUMN)
