"""Equal-count tiles over a whole table without a single-partition window.

``ntile(k) OVER (ORDER BY ...)`` with no partition moves every row into one
task.  Here the table is range-partitioned by the sort order (Spark samples
the boundaries, and the unique tie-breaker lets it split long runs of equal
values), each row gets its position inside its partition, and the per-
partition row counts -- one row per partition -- give every partition its
global offset.  The positioned rows are checkpointed so the counts and the
offsets are taken from the same materialised order even if a task is rerun.

Tables of many or wide rows are better ranked by :func:`ntile_by_value`, which
sorts only the rows around the borders of the tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.settings import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile (1-based) of the 0-based ``position`` among ``total`` rows.

    Same rule as SQL ``ntile``: ``total mod tiles`` leading tiles hold one
    extra row.
    """
    k = F.lit(tiles).cast("long")
    q = F.floor(total / k).cast("long")
    r = (total - q * k).cast("long")
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / F.when(q > 0, q)) + 1)
        .cast("long")
    )


def exact_ntile(df: DataFrame, order: list[Column], tiles: int, output: str, within: str | None = None) -> DataFrame:
    """Add ``output`` = ntile(``tiles``) over ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    result to be repeatable; ties are otherwise split arbitrarily, as SQL's
    ``ntile`` does.  ``within`` names a column without NULLs whose values are
    ranked apart; there is one row to broadcast for each of them.
    """
    checkpoint_dir(df.sparkSession)
    pos, part = "__tile_pos", "__tile_part"
    first = [F.col(within).asc()] if within else []
    placed = df.orderBy(*first, *order).withColumn(pos, F.monotonically_increasing_id()).checkpoint(eager=True)
    part_of = F.shiftright(F.col(pos), _LOCAL_BITS)
    sizes = placed.groupBy(part_of.alias(part)).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part,
        F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    # One row per partition of ``placed``: bounded by the partition count.
    ranked = placed.join(F.broadcast(offsets), part_of == F.col(part))
    if within:
        before = Window.orderBy(within).rowsBetween(Window.unboundedPreceding, -1)
        groups = placed.groupBy(within).agg(F.count(F.lit(1)).alias("__total"))
        groups = groups.withColumn("__before", F.coalesce(F.sum("__total").over(before), F.lit(0)))
        ranked = ranked.drop("__total").join(F.broadcast(groups), within)
        ranked = ranked.withColumn("__offset", F.col("__offset") - F.col("__before")).drop("__before")
    local = F.col(pos).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    position = F.col("__offset") + local
    return ranked.withColumn(output, tile_of(position, F.col("__total"), tiles)).drop(
        pos, part, "__offset", "__total"
    )


def ntile_by_value(df: DataFrame, value: str, tie: str, tiles: int, output: str, within: str | None = None) -> DataFrame:
    """Add ``output`` = ntile(``tiles``) over ``value`` and then ``tie``, both ascending, NULLs last.

    ``tie`` must be unique (within each value of ``within``, a column without
    NULLs).  No row of ``df`` is moved: counts per value show in which value each
    tile begins, only the rows with such a value are sorted by ``tie``, and every
    row is compared with the first rows of the tiles.  ``df`` is read several
    times, so pass a stored table or a projection of one.
    """
    groups = [within] if within else []
    key = F.struct(F.col(value).isNull().alias("none"), F.col(value).alias("value"))
    keyed = df.select(*groups, key.alias("__value"), F.struct(F.col(tie).isNull().alias("none"), F.col(tie).alias("tie")).alias("__tie"))
    counts = keyed.groupBy(*groups, "__value").agg(F.count(F.lit(1)).alias("__n"))
    upto = running_totals(counts.withColumn("__upto", F.col("__n")), groups, "__value", ["__upto"])
    totals = upto.groupBy(*groups).agg(F.max("__upto").alias("__total"))
    upto = upto.join(F.broadcast(totals), groups) if within else upto.crossJoin(F.broadcast(totals))

    def begins(first: Column, last: Column) -> Column:
        """Whether a tile begins at one of these positions."""
        before = F.when(first > 0, tile_of(first - 1, F.col("__total"), tiles)).otherwise(F.lit(0))
        return tile_of(last, F.col("__total"), tiles) > before

    # At most one row for each tile, of each group.
    cut = upto.where(begins(F.col("__upto") - F.col("__n"), F.col("__upto") - 1))
    earlier = Window.orderBy(*groups, "__value").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.col("__upto") - F.col("__n") - F.coalesce(F.sum("__n").over(earlier), F.lit(0))
    cut = cut.select(*groups, "__value", "__total", shift.alias("__shift"))
    placed = _positions(keyed.join(F.broadcast(cut), [*groups, "__value"]), [F.col(c) for c in (*groups, "__value", "__tie")], "__at")
    at = F.col("__at") + F.col("__shift")
    first_rows = placed.where(begins(at, at)).groupBy(*groups).agg(F.collect_list(F.struct("__value", "__tie")).alias("__first"))
    ranked = df.join(F.broadcast(first_rows), groups) if within else df.crossJoin(F.broadcast(first_rows))
    row = F.struct(key.alias("__value"), F.struct(F.col(tie).isNull().alias("none"), F.col(tie).alias("tie")).alias("__tie"))
    return ranked.withColumn(output, F.size(F.filter("__first", lambda first: first <= row)).cast("long")).drop("__first")


def _positions(df: DataFrame, order: list[Column], output: str) -> DataFrame:
    """Add the 0-based position of each row along ``order``."""
    checkpoint_dir(df.sparkSession)
    pos, part = "__tile_pos", "__tile_part"
    placed = df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id()).checkpoint(eager=True)
    part_of = F.shiftright(F.col(pos), _LOCAL_BITS)
    # One row per partition of ``placed``.
    sizes = placed.groupBy(part_of.alias(part)).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset"))
    local = F.col(pos).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return placed.join(F.broadcast(offsets), part_of == F.col(part)).withColumn(output, F.col("__offset") + local).drop(pos, part, "__offset")


def running_totals(df: DataFrame, groups: list[str], order: str, sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its running total along ``order`` within each group.

    The running sum of a large group is no single-task window: ranges of the
    sorted table are summed apart, and the totals of the ranges before are
    added.  ``order`` must be unique within a group.
    """
    checkpoint_dir(df.sparkSession)
    part = "__range"
    placed = df.repartitionByRange(*groups, order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy(part, *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and each group that begins in it.
    totals = placed.groupBy(part, *groups).agg(*[F.sum(c).alias(c) for c in sums])
    before = totals.select(part, *groups, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__before_{c}") for c in sums])
    summed = placed.withColumns({c: F.sum(c).over(local) for c in sums}).join(before, [part, *groups])
    return summed.withColumns({c: F.col(c) + F.col(f"__before_{c}") for c in sums}).select(*df.columns)
