"""Profiles of the raw extracts: what the cleaners change and drop, and why.

Each profile is one scan per raw table with every measure folded into a
single aggregate; per-column results are unpivoted with ``stack`` so the
driver only sees the final rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.text import lenient_decimal, lenient_integer, lenient_timestamp, strip_spaces, trim_to_null
from custlens.operators.dedupe import first_per_key
from custlens.operators.keys import any_null, key_json
from custlens.plans.cleaning import SPECS
from custlens.settings import lake_root
from custlens.sources.lake import publish_table
from custlens.sources.named import in_parallel
from custlens.sources.raw import RAW_COLUMNS, TABLE_NAMES, read_raw_table, read_raw_tables

# Typed columns of the raw tables and the rule that parses each.
TYPED_COLUMNS: list[tuple[str, str, str]] = [
    ("orders", "order_purchase_timestamp", "timestamp"),
    ("orders", "order_approved_at", "timestamp"),
    ("orders", "order_delivered_carrier_date", "timestamp"),
    ("orders", "order_delivered_customer_date", "timestamp"),
    ("orders", "order_estimated_delivery_date", "timestamp"),
    ("order_items", "order_item_id", "integer"),
    ("order_items", "shipping_limit_date", "timestamp"),
    ("order_items", "price", "decimal"),
    ("order_items", "freight_value", "decimal"),
    ("order_payments", "payment_sequential", "integer"),
    ("order_payments", "payment_installments", "integer"),
    ("order_payments", "payment_value", "decimal"),
    ("order_reviews", "review_score", "integer"),
    ("order_reviews", "review_creation_date", "timestamp"),
    ("order_reviews", "review_answer_timestamp", "timestamp"),
]
_RULES = {"integer": lenient_integer, "decimal": lenient_decimal, "timestamp": lenient_timestamp}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(agg: DataFrame, table: str, names: list[str], measures: list[str]) -> DataFrame:
    """Turn one wide row of ``<measure>_<i>`` columns into one row per name."""
    ids = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column"),
                        *[F.col(f"{m}_{i}").alias(m) for m in measures],
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("s")
    )
    return ids.select(F.lit(table).alias("table"), "s.*")


def raw_table_label(table: str) -> str:
    return f"raw_{table}"


def blank_value_profile_of(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL, blank and padded values of every raw column."""
    frames = []
    for table, df in raw.items():
        cols = RAW_COLUMNS[table]
        measures = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            v = F.col(c)
            stripped = strip_spaces(v)
            measures += [
                F.count_if(v.isNull()).alias(f"nulls_{i}"),
                F.count_if(stripped == "").alias(f"blanks_{i}"),
                F.count_if((stripped != "") & (stripped != v)).alias(f"padded_{i}"),
            ]
        agg = df.agg(*measures)
        for i in range(len(cols)):
            agg = agg.withColumn(f"rows_{i}", F.col("rows"))
        frames.append(
            _unpivot(agg, raw_table_label(table), cols, ["rows", "nulls", "blanks", "padded"])
        )
    return _union(frames)


def cast_failure_report_of(raw: dict[str, DataFrame]) -> DataFrame:
    """Present-but-unparseable values of every typed raw column."""
    frames = []
    for table in TABLE_NAMES:
        typed = [(c, rule) for t, c, rule in TYPED_COLUMNS if t == table]
        if not typed:
            continue
        measures = []
        for i, (c, rule) in enumerate(typed):
            present = trim_to_null(c)
            measures += [
                F.count(present).alias(f"present_{i}"),
                F.count_if(present.isNotNull() & _RULES[rule](present).isNull()).alias(f"failed_{i}"),
            ]
        agg = raw[table].agg(*measures)
        frames.append(
            _unpivot(agg, raw_table_label(table), [c for c, _ in typed], ["present", "failed"])
        )
    return _union(frames)


def exact_duplicate_rows_of(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct whole rows and exact repeats per raw table (no trimming)."""
    frames = []
    for table, df in raw.items():
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(
            total.crossJoin(distinct).select(
                F.lit(raw_table_label(table)).alias("table"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
            )
        )
    return _union(frames)


def null_key_rows_of(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per table that lose a key part to trimming or casting."""
    frames = []
    for table, df in raw.items():
        spec = SPECS[table]
        frames.append(
            spec.staged(df).agg(
                F.count_if(any_null(list(spec.keys))).alias("null_key_rows")
            ).select(F.lit(table).alias("table"), "null_key_rows")
        )
    return _union(frames)


def duplicate_key_groups_of(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys seen more than once before the dedupe, with how many row variants."""
    frames = []
    for table, df in raw.items():
        spec = SPECS[table]
        keys = list(spec.keys)
        rows = spec.staged(df).dropna(subset=keys)
        groups = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in spec.columns])).alias("variants"),
        )
        frames.append(
            groups.where(F.col("rows") > 1).select(
                F.lit(table).alias("table"), key_json(keys).alias("key_json"), "rows", "variants"
            )
        )
    return _union(frames)


def invalid_review_scores_of(reviews: DataFrame) -> DataFrame:
    """Trimmed score texts the 1-to-5 filter rejects, with row counts."""
    text = trim_to_null("review_score")
    score = lenient_integer(text)
    rejected = reviews.where(score.isNull() | ~score.between(1, 5))
    return rejected.groupBy(text.alias("score_text")).agg(F.count(F.lit(1)).alias("rows"))


# -- dropped rows ------------------------------------------------------------------------

#: A raw record repeated more often is written out by several tasks.
COPIES_PER_TASK = 10_000


def dropped_rows(raw: DataFrame, table: str) -> DataFrame:
    """The raw rows of one table that cleaning drops, untouched, each with its reason.

    The first reason that applies counts: ``bad_score``, ``null_key``, or
    ``duplicate`` for a row whose key keeps another row.  The first two are
    seen row by row.  For the third only rows of repeated keys move: equal
    records are counted before the shuffle, the winner of each key (first by
    the cleaned values, then by the raw text) gives up one copy, and the
    copies left over are written out again one by one.
    """
    spec = SPECS[table]
    keys = list(spec.keys)
    record = "raw_record"
    parsed = spec.parse(raw.select(*spec.columns, F.struct(*spec.columns).alias(record)))
    rule = spec.row_rule() if spec.row_rule is not None else F.lit(True)
    flagged = parsed.withColumn("reason", F.when(~rule, F.lit("bad_score")).when(any_null(keys), F.lit("null_key")))
    unusable = flagged.where(F.col("reason").isNotNull()).select("reason", f"{record}.*")

    keyed = flagged.where(F.col("reason").isNull()).drop("reason")
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    records = (
        keyed.join(repeated, keys, "left_semi")
        .groupBy(*spec.columns, record)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    winners = first_per_key(records, keys, spec.tie_order + [record]).select(*keys, record, F.lit(1).alias("won"))
    left_over = records.join(winners, keys + [record], "left").select(
        record, (F.col("copies") - F.coalesce("won", F.lit(0))).alias("copies")
    )
    return unusable.unionByName(_written_out(left_over.where("copies > 0"), record))


def _written_out(counted: DataFrame, record: str) -> DataFrame:
    """One row for each copy of a record, a frequent record's spread over the tasks."""
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = F.lit(COPIES_PER_TASK).cast("long")
    parts = counted.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "copies", step)))
    spread = parts.repartition(partitions, record, "start")
    last = F.least(F.col("copies"), F.col("start") + step - 1)
    return spread.withColumn("copy", F.explode(F.sequence("start", last))).select(
        F.lit("duplicate").alias("reason"), f"{record}.*"
    )


def quarantine(raw: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table's dropped rows to ``<root>/quarantine/<table>`` and read them back.

    The columns are ``table``, ``reason`` and those of the raw table.
    """
    return in_parallel(
        {
            t: (lambda t=t, df=df: publish_table(dropped_rows(df, t).select(F.lit(t).alias("table"), "*"), root, "quarantine", t))
            for t, df in raw.items()
        }
    )


def row_outcomes(raw: dict[str, DataFrame], dropped: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and reason; rows that were not dropped are ``kept``."""
    kept = [df.select(F.lit(t).alias("table"), F.lit("kept").alias("reason"), F.lit(1).alias("n")) for t, df in raw.items()]
    lost = [df.select("table", "reason", F.lit(1).alias("n")) for df in dropped.values()]
    back = [df.select("table", F.lit("kept").alias("reason"), F.lit(-1).alias("n")) for df in dropped.values()]
    counted = _union(kept + lost + back).groupBy("table", "reason").agg(F.sum("n").alias("rows"))
    return counted.where("rows > 0")


# -- jobs over raw extracts ----------------------------------------------------------

def blank_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank and padded counts for every raw column."""
    return blank_value_profile_of(read_raw_tables(spark, source_dir))


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unparseable values per typed raw column."""
    return cast_failure_report_of(read_raw_tables(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw rows per table."""
    return exact_duplicate_rows_of(read_raw_tables(spark, source_dir))


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table whose key is lost to trimming or casting."""
    return null_key_rows_of(read_raw_tables(spark, source_dir))


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys before the dedupe, exact repeats told from conflicts."""
    return duplicate_key_groups_of(read_raw_tables(spark, source_dir))


def invalid_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected review score texts."""
    return invalid_review_scores_of(read_raw_table(spark, source_dir, "order_reviews"))


def dropped_rows_by_reason(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Every raw row accounted for as kept or dropped, with the reason.

    Dropped rows are written to ``quarantine`` under the lake root
    (``output_root`` or the session's), one folder for each raw table.
    """
    raw = read_raw_tables(spark, source_dir)
    return row_outcomes(raw, quarantine(raw, output_root or lake_root(spark)))
