"""Data-quality checks on silver and gold tables.

A check is a query for violating rows; it passes when there are none.  The
declared checks are the key audit, uniqueness, not-NULL, accepted values,
relationships (orphans) and one row rule (no negative monetary or recency).
Every check here is a distributed aggregate; only the one-row-per-check
results are brought to the driver, to decide whether to stop a run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.functions.scoring import SEGMENTS
from custlens.operators.keys import any_null
from custlens.plans.cleaning import KEYS
from custlens.plans.marts import PERSON, Marts, assemble_customer_360
from custlens.settings import checkpoint_dir, lake_root
from custlens.sources.lake import layer_path, write_snapshot

ACCEPTED_STATUSES = [
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
]
ACCEPTED_SCORES = [1, 2, 3, 4, 5]
ACCEPTED_R_SCORES = [1, 2, 3, 4]
SILVER_TABLES = ["customers", "orders", "order_items", "order_payments", "order_reviews"]
GOLD_TABLES = [
    "customer_rfm",
    "customer_review_features",
    "customer_basket_payment_features",
    "customer_360",
]

# (table, column) pairs declared unique, and declared not NULL.
UNIQUE_COLUMNS = [
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("customer_rfm", PERSON),
    ("customer_review_features", PERSON),
    ("customer_basket_payment_features", PERSON),
    ("customer_360", PERSON),
]
NOT_NULL_COLUMNS = [
    ("customers", "customer_id"),
    ("customers", PERSON),
    ("orders", "order_id"),
    ("orders", "customer_id"),
    ("order_items", "order_id"),
    ("order_payments", "order_id"),
    ("customer_rfm", PERSON),
    ("customer_review_features", PERSON),
    ("customer_basket_payment_features", PERSON),
    ("customer_360", PERSON),
    ("customer_360", "customer_state"),
]


class QualityGateFailed(RuntimeError):
    """Raised when a gate or check fails; names every failing item."""

    def __init__(self, what: str, failing: list[str]):
        self.failing = failing
        super().__init__(f"{what} failed for: {', '.join(failing)}")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- key audit and pre-write gate --------------------------------------------------

def key_audit(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS) -> DataFrame:
    """Rows, distinct key tuples and NULL-key rows per table, with a verdict.

    Counted per key first (``groupBy`` groups a NULL part as a value), so a
    table already hash-partitioned on its key -- as the cleaners leave it --
    is audited without another shuffle.
    """
    frames = []
    for name, df in tables.items():
        k = keys[name]
        per_key = df.groupBy(*k).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(any_null(k), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
            ).select(F.lit(name).alias("table"), "*")
        )
    audit = _union(frames)
    passed = (F.col("total") > 0) & (F.col("total") == F.col("distinct_keys")) & (F.col("null_keys") == 0)
    return audit.withColumn("passed", passed)


def stored_key_audit(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS) -> DataFrame:
    """The key audit of stored tables, which moves hashes in place of keys.

    Keys with different hashes differ, so only a table in which a hash repeats
    is audited by the keys themselves.
    """
    hashed = {}
    for name, df in tables.items():
        hashed[name] = df.select(F.xxhash64(*keys[name]).alias("code"), F.when(~any_null(keys[name]), F.lit(0)).alias("complete"))
    audit = key_audit(hashed, {name: ["code", "complete"] for name in tables})
    rows = audit.collect()
    repeated = [r["table"] for r in rows if r["total"] != r["distinct_keys"]]
    if repeated:
        exact = {r["table"]: r for r in key_audit({t: tables[t] for t in repeated}, keys).collect()}
        rows = [exact.get(r["table"], r) for r in rows]
    return audit.sparkSession.createDataFrame(rows, audit.schema)


def prewrite_gate_of(tables: dict[str, DataFrame], keys: dict[str, list[str]] = KEYS, audit_of: Callable = key_audit) -> DataFrame:
    """Rows and distinct key tuples per table; passes when non-empty and unique."""
    audit = audit_of(tables, keys)
    passed = (F.col("total") > 0) & (F.col("total") == F.col("distinct_keys"))
    return audit.select("table", F.col("total").alias("rows"), "distinct_keys", passed.alias("passed"))


def enforce(report: DataFrame, what: str, name_col: str = "table", ok_col: str = "passed") -> DataFrame:
    """Collect a small verdict table; raise naming every failing row.

    Returns the collected verdicts as a DataFrame so callers can publish them
    without recomputing the checks.
    """
    rows = report.collect()
    failing = [str(r[name_col]) for r in rows if not r[ok_col]]
    if failing:
        raise QualityGateFailed(what, failing)
    return report.sparkSession.createDataFrame(rows, report.schema)


# -- declared column checks --------------------------------------------------------

def unique_violations(tables: dict[str, DataFrame], pairs=UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values occurring more than once, per declared column."""
    frames = []
    for table, column in pairs:
        c = F.col(column)
        frames.append(
            tables[table]
            .where(c.isNotNull())
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "occurrences")
        )
    return _union(frames)


def not_null_counts(tables: dict[str, DataFrame], pairs=NOT_NULL_COLUMNS) -> DataFrame:
    """NULL rows per declared column; one scan and one aggregate per table."""
    by_table: dict[str, list[str]] = {}
    for table, column in pairs:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = [F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("null_rows")) for c in columns]
        frames.append(tables[table].agg(F.array(*counts).alias("counts")).select(F.lit(table).alias("table"), F.inline("counts")))
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent row."""
    parent_keys = parent.select(F.col(parent_column or column).alias(column))
    return child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")


def values_outside(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def negative_monetary_or_recency(c360: DataFrame) -> DataFrame:
    return c360.where((F.col("monetary") < 0) | (F.col("recency_days") < 0)).select(
        PERSON, "monetary", "recency_days"
    )


def rfm_value_violations(rfm: DataFrame) -> DataFrame:
    r = values_outside(rfm, "r_score", ACCEPTED_R_SCORES).select(
        F.lit("r_score").alias("column"), F.col("r_score").cast("string").alias("value"), "rows"
    )
    s = values_outside(rfm, "rfm_segment", SEGMENTS).select(
        F.lit("rfm_segment").alias("column"), F.col("rfm_segment").alias("value"), "rows"
    )
    return r.unionByName(s)


# -- the 25-check report ---------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    test: str


def _key_failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """One row, column ``failures``, for a check that compares rows with each other."""
    df = tables[check.table]
    c = F.col(check.column)
    if check.test == "unique":
        failing = df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    else:
        parent, parent_col = RELATIONSHIPS[(check.table, check.column)]
        failing = orphans(df, tables[parent], check.column, parent_col)
    return failing.agg(F.count(F.lit(1)).alias("failures"))


def _row_failures(check: Check) -> Column:
    """The failures of a check that looks at one row at a time, as an aggregate."""
    c = F.col(check.column)
    if check.test == "not_null":
        return F.count_if(c.isNull())
    if check.test == "accepted_values":
        return F.count_distinct(F.when(~c.isin(*ACCEPTED_VALUES[(check.table, check.column)]), c))
    if check.test == "non_negative":
        return F.count_if((F.col("monetary") < 0) | (F.col("recency_days") < 0))
    raise ValueError(check.test)


RELATIONSHIPS = {
    ("orders", "customer_id"): ("customers", "customer_id"),
    ("order_items", "order_id"): ("orders", "order_id"),
    ("order_payments", "order_id"): ("orders", "order_id"),
}
ACCEPTED_VALUES = {
    ("orders", "order_status"): ACCEPTED_STATUSES,
    ("order_reviews", "review_score"): ACCEPTED_SCORES,
    ("customer_rfm", "r_score"): ACCEPTED_R_SCORES,
    ("customer_rfm", "rfm_segment"): SEGMENTS,
}

DECLARED_CHECKS = [
    Check("customers", "customer_id", "unique"),
    Check("customers", "customer_id", "not_null"),
    Check("customers", PERSON, "not_null"),
    Check("orders", "order_id", "unique"),
    Check("orders", "order_id", "not_null"),
    Check("orders", "customer_id", "not_null"),
    Check("orders", "customer_id", "relationships"),
    Check("orders", "order_status", "accepted_values"),
    Check("order_items", "order_id", "not_null"),
    Check("order_items", "order_id", "relationships"),
    Check("order_payments", "order_id", "not_null"),
    Check("order_payments", "order_id", "relationships"),
    Check("order_reviews", "review_score", "accepted_values"),
    Check("customer_rfm", PERSON, "unique"),
    Check("customer_rfm", PERSON, "not_null"),
    Check("customer_rfm", "r_score", "accepted_values"),
    Check("customer_rfm", "rfm_segment", "accepted_values"),
    Check("customer_review_features", PERSON, "unique"),
    Check("customer_review_features", PERSON, "not_null"),
    Check("customer_basket_payment_features", PERSON, "unique"),
    Check("customer_basket_payment_features", PERSON, "not_null"),
    Check("customer_360", PERSON, "unique"),
    Check("customer_360", PERSON, "not_null"),
    Check("customer_360", "customer_state", "not_null"),
    Check("customer_360", "monetary", "non_negative"),
]


def quality_report(tables: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per check: table, column, test, failures, passed.

    All checks of a table that look at one row at a time share one scan.
    """
    frames, by_table = [], {}
    for ch in checks:
        if ch.test in ("unique", "relationships"):
            named = [F.lit(value).alias(name) for name, value in vars(ch).items()]
            frames.append(_key_failures(ch, tables).select(*named, "failures"))
        else:
            by_table.setdefault(ch.table, []).append(ch)
    for table, shared in by_table.items():
        found = [F.struct(F.lit(ch.column).alias("column"), F.lit(ch.test).alias("test"), _row_failures(ch).alias("failures")) for ch in shared]
        frames.append(tables[table].agg(F.array(*found).alias("found")).select(F.lit(table).alias("table"), F.inline("found")))
    return _union(frames).withColumn("passed", F.col("failures") == 0)


def checked_columns(table: str) -> list[str]:
    """The columns of a table that any declared check reads."""
    declared = [(ch.table, ch.column) for ch in DECLARED_CHECKS]
    pairs = {*declared, *UNIQUE_COLUMNS, *NOT_NULL_COLUMNS, *RELATIONSHIPS.values()}
    return sorted(column for name, column in pairs if name == table)


def failed_checks(report_rows) -> list[str]:
    return [f"{r['table']}.{r['column']} {r['test']}" for r in report_rows if not r["passed"]]


RUN_SCHEMA = "run_id string not null, finished_at timestamp not null, status string not null, failed_checks array<string> not null"


def record_run(report: DataFrame, root: str) -> tuple[str, DataFrame, list[str]]:
    """Run the checks of a report once, store it, and log the run as passed or failed.

    Returns the run's id, the finished report and the names of the failed checks.
    """
    spark, run_id = report.sparkSession, uuid.uuid4().hex
    rows = report.collect()
    failed = failed_checks(rows)
    finished = spark.createDataFrame(rows, report.schema)
    write_snapshot(finished, root, "runs", f"quality_{run_id}")
    entry = (run_id, dt.datetime.now(dt.timezone.utc), "failed" if failed else "passed", failed)
    spark.createDataFrame([entry], RUN_SCHEMA).write.mode("append").parquet(layer_path(root, "runs", "log"))
    return run_id, finished, failed


def silver_and_gold(m: Marts, silver: Iterable[str] = SILVER_TABLES) -> dict[str, DataFrame]:
    """The checked tables built from one set of cleaned tables: all of gold, and ``silver``.

    Each table is read by several checks, so all are materialised once
    (checkpoints, taken side by side), silver tables with the checked columns only; customer_360 is then assembled from
    the materialised feature tables instead of rebuilding them.
    """
    checkpoint_dir(m.tables["orders"].sparkSession)
    m.staged  # read by every gold mart: materialise it first
    first = {
        **{t: m.tables[t].select(checked_columns(t)) for t in silver},
        "customer_rfm": m.customer_rfm,
        "customer_review_features": m.customer_review_features,
        "customer_basket_payment_features": m.customer_basket_payment_features,
        "latest_profile": m.latest_profile,
    }
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        done = {t: pool.submit(df.checkpoint, True) for t, df in first.items()}
        tables = {t: f.result() for t, f in done.items()}
    wide = assemble_customer_360(
        tables["customer_rfm"],
        tables.pop("latest_profile"),
        tables["customer_review_features"],
        tables["customer_basket_payment_features"],
        m.build_time(),
    )
    tables["customer_360"] = wide.checkpoint(eager=True)
    return tables


# -- jobs over raw extracts ----------------------------------------------------------

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("total", T.LongType(), False),
        T.StructField("distinct_keys", T.LongType(), False),
        T.StructField("null_keys", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def silver_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key audit of the five cleaned tables; fails naming every failing table."""
    m = Marts.from_raw(spark, source_dir)
    return enforce(key_audit({t: m.tables[t] for t in SILVER_TABLES}), "key audit")


def prewrite_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-write gate over the five cleaned tables; fails on empty or repeated keys."""
    m = Marts.from_raw(spark, source_dir)
    return enforce(prewrite_gate_of({t: m.tables[t] for t in SILVER_TABLES}), "pre-write gate")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in the six columns declared unique."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return unique_violations(silver_and_gold(m, {t for t, _ in UNIQUE_COLUMNS} & {*SILVER_TABLES}))


def check_not_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in the eleven columns declared not NULL."""
    m = Marts.from_raw(spark, source_dir, share_staging=True)
    return not_null_counts(silver_and_gold(m, {t for t, _ in NOT_NULL_COLUMNS} & {*SILVER_TABLES}))


def check_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer_id matches no customer row."""
    m = Marts.from_raw(spark, source_dir)
    return orphans(m.tables["orders"], m.tables["customers"], "customer_id").select(
        "order_id", "customer_id"
    )


def check_orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose order_id matches no order."""
    m = Marts.from_raw(spark, source_dir)
    return orphans(m.tables["order_items"], m.tables["orders"], "order_id").select(
        "order_id", "order_item_id"
    )


def check_orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose order_id matches no order."""
    m = Marts.from_raw(spark, source_dir)
    return orphans(m.tables["order_payments"], m.tables["orders"], "order_id").select(
        "order_id", "payment_sequential", "payment_value"
    )


def check_order_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the accepted eight, with row counts."""
    m = Marts.from_raw(spark, source_dir)
    return values_outside(m.tables["orders"], "order_status", ACCEPTED_STATUSES)


def check_review_score_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores outside 1 to 5, with row counts."""
    m = Marts.from_raw(spark, source_dir)
    return values_outside(m.tables["order_reviews"], "review_score", ACCEPTED_SCORES)


def check_rfm_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_rfm rows with an r_score or segment outside the accepted values."""
    return rfm_value_violations(Marts.from_raw(spark, source_dir).customer_rfm)


def check_monetary_recency_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with negative monetary value or recency."""
    return negative_monetary_or_recency(Marts.from_raw(spark, source_dir, share_staging=True).person_value_and_recency)


def gold_quality_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The 25 declared checks on the silver and gold tables, one row each.

    All of them run; the run log under the lake root says whether any failed.
    """
    tables = silver_and_gold(Marts.from_raw(spark, source_dir, share_staging=True))
    return record_run(quality_report(tables), output_root or lake_root(spark))[1]
