"""URL verdicts from host and path rules and a list of blocked URLs.

The list may hold billions of URLs.  A blocked Bloom filter of fixed size
sorts out nearly all pages that it doesn't name; what passes is joined with
the list itself, so a false hit of the filter changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter, each of which holds all bits of its keys; about a megabyte to broadcast.
BLOCKS = 1 << 17
BITS_PER_KEY = 4


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that begin like the rule's."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty for a null or relative URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, fragment, closing slash or ``utm_`` parameters."""
    query = F.split(F.regexp_extract(url, r"^(?s)[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.startswith("utm_"))), "&")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS))


def _bits(key: Column) -> Column:
    """The bits of a key within its block."""
    mixed = F.xxhash64(F.lit("bits"), key)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """The used blocks of a filter of the column ``key``: at most ``BLOCKS`` rows."""
    return keys.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))


def _rule_struct(rule: Rule, host: Column, path: Column) -> Column:
    fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
    return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """Allow or block every page by its URL.

    The longest rule that fits decides.  Without one, a page is blocked if
    ``listed`` (column ``url``) names it in any spelling.  Returns page_id,
    host, path, rule (null if none fits) and verdict.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key"))
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))
    fitting = F.coalesce(*(_rule_struct(r, F.col("host"), F.col("path")) for r in longest), F.lit(None))
    rows = rows.withColumn("by_rule", fitting if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))

    keys = listed.select(canonical_url(F.col("url").cast("string")).alias("key")).where("key != ''").distinct()
    blocks = F.broadcast(bloom_filter(keys))
    rows = rows.withColumn("block", F.when(F.col("by_rule").isNull() & (F.col("key") != ""), _block(F.col("key"))))
    rows = rows.join(blocks, "block", "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")), F.lit(False))
    rows = rows.withColumn("possible", possible)

    named = rows.where("possible").join(keys.withColumn("named", F.lit(True)), "key", "left")
    others = rows.where("not possible").withColumn("named", F.lit(None).cast("boolean"))
    verdict = F.coalesce("by_rule.verdict", F.when(F.col("named"), "block").otherwise("allow"))
    return named.unionByName(others).select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"), verdict.alias("verdict"))
