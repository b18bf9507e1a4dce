"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task handles with ease; small graphs take few tasks and files.
ROWS_PER_PARTITION = 250_000


def _hang_on_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    ``links`` has ``a > b``.  With ``larger_only`` the neighbours above a node
    move (both directions are read); otherwise those below it and itself.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches, as (node, component).

    ``links`` holds two columns of comparable values, in either order; nulls
    and links of a node to itself count for nothing, and nodes without links
    do not appear.  Neighbours are hung on least nodes until every link leads
    to its component's least node.  The number of steps grows with the
    logarithm of a component's size; no node's links are gathered in one row,
    and each step is written to the checkpoint folder.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.distinct().checkpoint()
    partitions = 1 + links.count() // ROWS_PER_PARTITION  # no step makes more links
    shape = None
    while True:
        links = _hang_on_least(_hang_on_least(links, True), False).coalesce(partitions).checkpoint()
        # Stars only: no node is both above one and below another.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == shape:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b"), F.col("b")).distinct())
        shape = now
