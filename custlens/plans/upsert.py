"""Merging new raw rows into silver tables by key.

A batch is cleaned with the same rules as a full rebuild and merged with
the current silver table; for every key the winner is again the first row
by the non-key columns ascending, NULLs last.  Because that winner is a
minimum over all rows ever seen, merging batches in any order, or the same
batch twice, gives exactly the full-rebuild table.

Two layouts are supported.  A published table is rewritten whole on each merge.
A folder partitioned by a hash bucket of the key
(:func:`merge_into_bucketed_silver`) has only the buckets the batch touches
read, re-ranked and replaced; the rest of the table is not read or written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.dedupe import drop_null_keys, first_per_key
from custlens.plans.cleaning import SPECS
from custlens.sources.lake import BUCKET_COLUMN, is_missing_path, layer_path, read_layer_table, write_snapshot
from custlens.sources.named import switch_names, write_beside


def merge_into_silver(
    spark: SparkSession, root: str, table: str, raw_batch: DataFrame, schema: str = "silver"
) -> DataFrame:
    """Clean ``raw_batch`` and merge it into the published table ``<schema>.<table>``.

    The merged table is written beside the one it reads, which stays in place
    until the new one is complete.  Returns the new table.
    """
    spec = SPECS[table]
    keys = list(spec.keys)
    name = f"{schema}.{table}"
    incoming = spec.clean(raw_batch)
    if not spark.catalog.tableExists(name):
        merged = incoming
    else:
        # Only keys present in the batch can change their winner: those are
        # re-ranked together with the batch, the rest pass through.  Both
        # joins take just the batch's key set on their right side, which
        # Spark broadcasts when it is small, leaving the table unshuffled.
        existing = spark.table(name)
        batch_keys = incoming.select(*keys)
        untouched = existing.join(batch_keys, keys, "left_anti")
        touched = existing.join(batch_keys, keys, "left_semi")
        winners = first_per_key(touched.unionByName(incoming), keys, spec.tie_order)
        merged = untouched.unionByName(winners)
    switch_names(spark, {name: write_beside(merged, root, name)})
    return spark.table(name)


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Hash bucket (0 .. buckets-1) of a key; the same key always lands in one."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into_bucketed_silver(
    spark: SparkSession, root: str, table: str, raw_batch: DataFrame, buckets: int = 256
) -> DataFrame:
    """Merge ``raw_batch`` into a silver table partitioned by key bucket.

    Only the buckets holding the batch's keys are read -- a semi-join on the
    partition column with the touched bucket numbers (at most ``buckets``
    rows, broadcast) lets Spark prune the other partitions at run time --
    re-ranked with the batch and replaced (dynamic partition overwrite).
    ``buckets`` must stay the same for the life of the table.  Returns the
    whole merged table.
    """
    spec = SPECS[table]
    keys = list(spec.keys)
    # Repeated keys of the batch are ranked together with the table's rows.
    incoming = drop_null_keys(spec.staged(raw_batch), keys).withColumn(BUCKET_COLUMN, key_bucket(keys, buckets))
    path = layer_path(root, "silver", table)
    try:
        candidates = spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        candidates = incoming
    else:
        touched = F.broadcast(incoming.select(BUCKET_COLUMN).distinct())
        current = candidates.join(touched, BUCKET_COLUMN, "left_semi").select(*incoming.columns)
        candidates = current.unionByName(incoming)
    # The bucket follows from the key; named first, it leaves the rows sorted as the write needs them.
    merged = first_per_key(candidates, [BUCKET_COLUMN, *keys], spec.tie_order)
    # The buckets read are replaced only after the last of the new files is written.
    write_snapshot(merged, root, "silver", table, partition_by=BUCKET_COLUMN)
    return read_layer_table(spark, root, "silver", table)
