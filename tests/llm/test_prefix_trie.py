"""The conversation trie equals one built from a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from custlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        rows.add((min(ids), len(prefix), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def random_conversations(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    # Made-up turns: few different ones, so that beginnings repeat.
    rng = random.Random(seed)
    turns = [("user", "é" * 3), ("user", ""), ("", "user"), ("assistant", "é" * 3), ("user", "hello, there")]
    return {rng.randrange(10**6) - 5000: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for _ in range(n)}


def rows_of(frame) -> set[tuple]:
    found = [tuple(row) for row in frame.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("most", [1, 3, 256])
def test_trie_equals_plain_version(spark, most):
    conversations = random_conversations(300, most)
    rows = [(c, k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, most)
    assert rows_of(trie) == plain_trie(conversations)


def test_many_copies_of_one_conversation(spark):
    conversations = {i: [("user", "hi"), ("assistant", "hello")] for i in range(3000)} | {5000: [("user", "hi")]}
    rows = [(c, k, *turn, "") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA), most=1)) == plain_trie(conversations)


def test_turns_without_number_come_first_and_rows_without_conversation_go(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, "system", "a", ""), (None, 0, "user", "c", ""), (2, 0, "system", "a", "")]
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie({1: [("system", "a"), ("user", "b")], 2: [("system", "a")]})


def test_no_conversation_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
