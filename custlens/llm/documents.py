"""Documents on their way through an operator that reads their ids and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Texts go to Python processes in batches of about so many bytes, each held there and in the JVM several times over.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches of the session, unless it has a limit of its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def quoted(column: str) -> str:
    """The name as Spark reads it, so that a dot in it is no path."""
    return "`" + column.replace("`", "``") + "`"


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a struct ``rest`` of the other columns, whatever their names."""
    others = [F.col(quoted(c)) for c in docs.columns if c.lower() not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), rest.alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the documents that ``packed`` took apart."""
    return rows.select(*(F.col(c) if c.lower() in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in columns))
