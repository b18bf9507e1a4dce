"""Secrets in documents, told from copied examples by who owns them.

Three patterns find values that are secrets by their form.  Any other long
token counts as a candidate.  Candidates are compared over the whole corpus:
one that a single owner uses looks live, one that many owners share is an
example that was copied.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the value, and the least length of the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]{12,}", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
#: Any other token that may be a key: long, with letters and digits.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
OWNED = "owned"
ORDER = [kind for kind, *_ in PATTERNS] + [OWNED]

_SPANS = "array<struct<start:int,rank:int,end:int,value:bigint>>"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern with their places in characters."""
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("match"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.xxhash64(part["value"]).alias("value"))
        spans = F.when(F.length(part["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, begin, step)["spans"]).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end in order, joined by commas."""
    kinds = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in whole texts and add tokens that only one owner uses.

    Reads ``doc_id`` (the repository of a text), ``text`` and ``source`` (its
    owner).  Returns doc_id, n_assign, n_access, n_hex, base (the spans of
    these three), spans (all spans), n_live and n_copied (spans whose value one
    owner or several owners have) and repositories (the most documents that
    share one of the values).  Spans are texts of kind:start:end, counted in
    characters.  A null text has none.  A null source counts as one owner.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(*(_spans(text, k, *rest) for k, (_, *rest) in enumerate(PATTERNS)))
    found = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("owner"), base.alias("base"), _spans(text, len(PATTERNS), CANDIDATE, 0, 20).alias("tokens"), text.alias("text"))
    mixed = lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] <= s["end"]) & (b["end"] >= s["start"]))
    found = found.withColumn("tokens", F.filter("tokens", lambda s: mixed(s) & apart(s))).drop("text")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # fixes the row numbers

    spans = found.where("size(base) + size(tokens) > 0").select("row", "doc_id", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
    by_owner = spans.groupBy("span.value", "owner", "doc_id").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    shared = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = spans.join(shared, spans["span.value"] == shared["value"])
    owned = F.when((F.col("span.rank") < len(PATTERNS)) | (F.col("owners") == 1), F.col("span"))
    judged = judged.groupBy("row").agg(
        F.collect_list(owned).alias("spans"),
        F.count_if(F.col("owners") == 1).alias("n_live"),
        F.count_if(F.col("owners") > 1).alias("n_copied"),
        F.max("repositories").alias("repositories"),
    )
    count = lambda k: F.size(F.filter("base", lambda s: s["rank"] == k)).cast("long")
    return found.join(judged, "row", "left").select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(PATTERNS)),
        _listed(F.col("base")).alias("base"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_copied", "repositories")),
    )
