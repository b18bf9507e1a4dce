"""CSV export and re-scan of the raw extracts.

Raw extracts travel as headed CSV with '"' as quote and escape and line
breaks inside quoted values.  This job writes each table in that dialect,
scans it back with the all-text schema and compares the two as multisets
of rows (after trimming, and with CR LF read back as LF).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.text import trim_to_null
from custlens.settings import lake_root
from custlens.sources.raw import RAW_COLUMNS, TABLE_NAMES, read_raw_csv, read_raw_table, write_raw_csv


def _comparable(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *[trim_to_null(F.regexp_replace(F.col(c), "\r\n", "\n")).alias(c) for c in RAW_COLUMNS[table]]
    )


def roundtrip_table(source: DataFrame, table: str, path: str) -> DataFrame:
    """Write ``source`` as CSV at ``path``, scan it back, count mismatches."""
    write_raw_csv(source, path)
    scanned = read_raw_csv(source.sparkSession, path, table)
    written = source.agg(F.count(F.lit(1)).alias("rows_written"))
    read = scanned.agg(F.count(F.lit(1)).alias("rows_read"))
    # Multiset difference as signed counts per distinct row: identical rows
    # collapse map-side, and nothing is replicated back out.
    signed = _comparable(scanned, table).withColumn("side", F.lit(1)).unionByName(
        _comparable(source, table).withColumn("side", F.lit(-1))
    )
    surplus = signed.groupBy(*RAW_COLUMNS[table]).agg(F.sum("side").alias("d"))
    mismatched = surplus.agg(
        F.coalesce(F.sum(F.greatest(F.col("d"), F.lit(0))), F.lit(0)).cast("long").alias("mismatched")
    )
    return written.crossJoin(read).crossJoin(mismatched).select(
        F.lit(f"raw_{table}").alias("table"), "rows_written", "rows_read", "mismatched"
    )


def csv_roundtrip_scan(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Export every raw table as CSV and check the scan returns the same rows."""
    root = (output_root or lake_root(spark)) + "/exports/csv"
    frames = [
        roundtrip_table(read_raw_table(spark, source_dir, t), t, f"{root}/{t}") for t in TABLE_NAMES
    ]
    result = reduce(lambda a, b: a.unionByName(b), frames)
    # Materialise now: the files under ``root`` are replaced on the next run.
    return spark.createDataFrame(result.collect(), result.schema)
