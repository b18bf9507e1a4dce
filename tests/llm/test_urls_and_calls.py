"""URL verdicts and tool-call linking on small invented rows."""

from __future__ import annotations

import random

from custlens.llm.tool_calls import link_tool_calls
from custlens.llm.url_filter import Rule, filter_urls

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow")]
SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}}


def test_longest_rule_then_list(spark):
    urls = ["http://x.NET/1", "https://b.a.net/en/x?q#f", "http://anet/en/", "http://www.bad.org/p/?utm_source=x", "http://bad.org/P", None, "no scheme", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p#top",), (None,), ("https://bad.org/p",)], "url string")
    found = [tuple(r)[1:] for r in filter_urls(pages, RULES, listed).orderBy("page_id").collect()]
    assert found == [
        ("x.net", "/1", "net/", "block"),
        ("b.a.net", "/en/x", "a.net/en/", "allow"),
        ("anet", "/en/", None, "allow"),
        ("www.bad.org", "/p/", None, "block"),
        ("bad.org", "/P", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("net", "", None, "allow"),
    ]
    assert filter_urls(pages.limit(0), [], listed.limit(0)).count() == 0


def test_calls_are_linked_ordered_and_checked(spark):
    # Invented tool calls.
    chain = [(1, k, f"c{k}", f"c{k - 1}" if k else None, "search", '{"query":"q","limit":1}') for k in range(20)]
    others = [(2, 1, "x", "y", "search", '{"limit":1.5,"z":{"b":1,"a":2}}'), (2, 2, "y", "x", "other", "{"), (2, 3, None, None, "search", None)]
    calls = spark.createDataFrame(chain + others, "conv_id long, turn long, call_id string, after string, name string, arguments string")
    results = spark.createDataFrame([(1, "c0", 5, "late"), (1, "c0", 1, 'say "hi"'), (1, "lost", 1, "x"), (2, "c0", 0, "other conversation")], "conv_id long, call_id string, turn long, content string")
    found = link_tool_calls(calls, results, SCHEMAS).collect()
    assert [r.level for r in found if r.conv_id == 1] == list(range(20))
    assert found[0].message == '{"arguments":{"limit":1,"query":"q"},"id":"c0","name":"search","result":"say \\"hi\\""}' and found[0].problems == []
    by_id = {r.call_id: r for r in found if r.conv_id == 2}
    assert by_id["x"].problems == ["query is missing", "limit is no integer", "z is unknown", "waits for itself"] and by_id["x"].level is None
    assert '"arguments":{"limit":1.5,"z":{"a":2,"b":1}}' in by_id["x"].message
    assert by_id["y"].problems[0] == "arguments are no object" and by_id["y"].message.startswith('{"arguments":"{"')
    assert by_id[None].level == 0 and not by_id[None].answered


def test_levels_and_answers_match_plain_version(spark):
    # Invented calls; conversations share their ids.
    rng = random.Random(6)
    name = lambda: rng.choice([None, *(f"call_{k}" for k in range(6))])
    calls = [(rng.randrange(40), k, name(), name(), "search", "{}") for k in range(200)]
    results = [(rng.randrange(40), name(), k, str(k)) for k in range(150)]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        SCHEMAS,
    ).collect()

    def level(conv_id, call_id, seen=()):
        if call_id is None:
            return 0
        after = min((c[3] for c in calls if c[:1] + c[2:3] == (conv_id, call_id) and c[3] is not None), default=None)
        if after is None or not any(c[0] == conv_id and c[2] == after for c in calls):
            return 0
        if after in (*seen, call_id):
            return None
        before = level(conv_id, after, (*seen, call_id))
        return None if before is None else before + 1

    def answer(conv_id, call_id):
        return min((r[2:] for r in results if r[:2] == (conv_id, call_id) and call_id), default=(None, None))[1]

    assert len(found) == len(calls)
    for row in found:
        content = answer(row.conv_id, row.call_id)
        assert (row.level, row.answered) == (level(row.conv_id, row.call_id), content is not None), row
        assert content is None or f'"result":"{content}"' in row.message
