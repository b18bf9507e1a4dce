"""A set of raw extracts in one place, in Parquet or CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.lake import is_missing_path
from custlens.sources.raw import TABLE_NAMES, raw_schema, read_raw_csv

#: Only these extracts hold text typed by people, which may contain line breaks.
FREE_TEXT_TABLES = ("customers", "order_reviews")


@dataclass(frozen=True)
class RawSource:
    """The five raw extracts under ``location``.

    ``pattern`` names one table's file or folder inside ``location``; by
    default ``raw_<table>.parquet`` for Parquet and ``<table>.csv`` for
    headed CSV.  A folder of many files is read as one table.
    """

    location: str
    format: str = "parquet"
    pattern: str | None = None

    def path(self, table: str) -> str:
        default = "raw_{table}.parquet" if self.format == "parquet" else "{table}.csv"
        return f"{self.location.rstrip('/')}/{(self.pattern or default).format(table=table)}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one extract with its all-text schema.

        CSV files without free text are split, so a large one is read by many tasks.
        """
        if self.format == "parquet":
            return spark.read.schema(raw_schema(table)).parquet(self.path(table))
        return read_raw_csv(spark, self.path(table), table, multiline=table in FREE_TEXT_TABLES)

    def row_counts(self, spark: SparkSession, tables: list[str] = TABLE_NAMES) -> DataFrame:
        """Data rows per expected extract.

        A missing extract and a file of zero bytes count 0; a damaged file
        fails the count with an error that names it.
        """
        frames = []
        for t in tables:
            try:
                counted = self.read(spark, t).agg(F.count(F.lit(1)).alias("rows"))
            except AnalysisException as error:
                if not is_missing_path(error):
                    raise
                counted = spark.range(1).select(F.lit(0).cast("long").alias("rows"))
            frames.append(counted.select(F.lit(t).alias("table"), "rows"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
