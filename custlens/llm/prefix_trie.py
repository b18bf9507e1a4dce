"""The trie of conversation prefixes, built as a burst trie.

Conversations that begin alike share the nodes of their common turns, so a
cache or a packed training batch needs these turns only once.

A conversation is the string of its turn ids.  Equal conversations are one
string with a count.  All strings start in one container.  A container with too
many of them bursts: its node becomes a head of the trie, and the strings move
to a container for each next turn id.  What remains are small containers; each
is sorted and swept once into its nodes.  Heads add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A container with more different conversations bursts.
CONTAINER = 256
#: Bytes of a turn id: a checksum of role and text, then the text's size.
TURN = 24
#: Conversation ids that differ only in so many low bits are joined in one step of a digest.
BLOCK_BITS = 8
ROOT = b"\0"
_BATCH = 10_000

_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, end_id long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation with its turn ids, in order, as one binary string."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    checksum = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.unhex(F.concat(checksum, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("at"), turn.alias("id")).alias("turn")).dropna(subset="conv_id")
    paths = rows.groupBy("conv_id").agg(F.expr("unhex(array_join(transform(sort_array(collect_list(turn)), t -> hex(t.id)), ''))").alias("path"))
    if conversations is None:
        return paths
    known = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
    return known.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.expr("x''")).alias("path"))


def _burst(strings: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Split the strings into containers of at most ``most``; returns these and the heads above them.

    Each round handles one depth.  There are as many rounds as turns that more
    than ``most`` different conversations have in common.
    """
    first = {"container": F.lit(ROOT), "heads": F.expr("cast(array() as array<binary>)"), "parent_conv_id": F.lit(None).cast("long")}
    waiting = strings.withColumns(first).checkpoint()
    settled, heads, depth = [], [], 0
    while True:
        here = F.octet_length("path") == depth * TURN
        sizes = waiting.groupBy("container").agg(
            F.count("*").alias("strings"),
            F.min("conv_id").alias("head_id"),
            F.sum("copies").alias("n_convs"),
            F.max(F.when(here, F.col("conv_id"))).alias("end_id"),
            F.any_value("heads").alias("heads"),
            F.any_value("parent_conv_id").alias("parent_conv_id"),
            F.any_value(F.substring("path", depth * TURN - 7, 8) if depth else F.expr("x'00'")).alias("size"),
        )
        full = sizes.where(F.col("strings") > most).checkpoint()
        if full.isEmpty():
            return reduce(DataFrame.union, [*settled, waiting]), reduce(DataFrame.union, heads) if heads else None
        heads.append(full.withColumn("depth", F.lit(depth).cast("long")))
        settled.append(waiting.join(full.select("container"), "container", "left_anti").select(waiting.columns))
        moved = waiting.where(~here).join(full.select("container", "head_id"), "container")
        following = F.unhex(F.md5(F.concat("container", F.substring("path", depth * TURN + 1, TURN))))
        waiting = moved.select("path", "conv_id", "copies", following.alias("container"), F.concat("heads", F.array("container")).alias("heads"), F.col("head_id").alias("parent_conv_id")).checkpoint()
        depth += 1


def sweep(strings: list[tuple[bytes, int, int]], depth: int, parent: int | None) -> list[list]:
    """The nodes of a container whose sorted strings (path, conv_id, copies) agree in their first ``depth`` turns.

    The container's own node comes last.
    """
    nodes: list[list] = []
    stack: list[list] = []  # conv_id, n_convs, n_children, n_leaves, saved, end_id, numbers of the child nodes
    path = b""

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            conv_id, n_convs, n_children, n_leaves, saved, end_id, children = stack.pop()
            at = depth + len(stack)
            saved += (n_convs - 1) * int.from_bytes(path[at * TURN - 8 : at * TURN], "big") if at else 0
            n_leaves = n_leaves or 1
            for child in children:
                nodes[child][2] = conv_id
            if stack:
                above = stack[-1]
                above[0], above[1], above[2], above[3], above[4] = min(above[0], conv_id), above[1] + n_convs, above[2] + 1, above[3] + n_leaves, above[4] + saved
                above[6].append(len(nodes))
            nodes.append([conv_id, at, parent, n_convs, n_children, n_leaves, saved, end_id])

    for own, conv_id, copies in strings:
        shared = depth
        while stack and shared < depth + len(stack) - 1 and own[shared * TURN : (shared + 1) * TURN] == path[shared * TURN : (shared + 1) * TURN]:
            shared += 1
        if stack:
            close(shared - depth + 1)
        path = own
        while depth + len(stack) <= len(own) // TURN:
            stack.append([conv_id, 0, 0, 0, 0, None, []])
        stack[-1][0], stack[-1][1], stack[-1][5] = min(stack[-1][0], conv_id), copies, conv_id
    close(0)
    return nodes


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 8 + [pa.list_(pa.binary())]
    names = [*(part.split()[0] for part in _NODES.split(", ")), "heads"]
    found: list[list] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)], names)

    for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
        strings = list(rows)  # a container holds few
        heads, parent = strings[0][4:]
        nodes = sweep([row[1:4] for row in strings], len(heads), parent)
        found += [[*node, None] for node in nodes[:-1]]
        found.append([*nodes[-1], heads])
        if len(found) >= _BATCH:
            yield batch()
            found = []
    yield batch()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends, digests = [], []
    for _, blocks in groupby(_rows(batches), key=lambda row: row[0]):
        first, digest = None, hashlib.sha256()
        for _, _, lowest, text in blocks:
            digest.update((text if first is None else "," + text).encode())
            first = lowest if first is None else first
        ends.append(first)
        digests.append(digest.hexdigest())
        if len(ends) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()), pa.array(digests)], ["end_id", "ends_sha256"])
            ends, digests = [], []
    yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()), pa.array(digests, pa.string())], ["end_id", "ends_sha256"])


def equal_conversations(paths: DataFrame) -> DataFrame:
    """A digest of each set of equal conversations, by the smallest id (``end_id``).

    It is the SHA-256 of the ids in ascending order, joined by commas.  Blocks of
    neighbouring ids are joined side by side, so that many copies of one
    conversation leave few rows for the task that reads them in order.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = paths.groupBy(F.md5("path").alias("same"), F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    blocks = blocks.select("same", "block", F.element_at("ids", 1).alias("lowest"), F.concat_ws(",", F.col("ids").cast("array<string>")).alias("text"))
    return blocks.repartition("same").sortWithinPartitions("same", "block").mapInArrow(_digests, "end_id long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = CONTAINER) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns go by
    ``turn``, nulls first; ties have a fixed order.  A null role or text is
    empty, rows without conv_id are left out, and repeated rows are turns of
    their own.
    ``conversations`` (conv_id) names those that may have no turns.  A
    conversation travels as one record of ``TURN`` bytes a turn.

    Returns conv_id (smallest of the conversations that begin so), depth (in
    turns), parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children at or below this one), saved_tokens (bytes of text that need not be
    stored again, at and below this one) and ends_sha256 (see
    ``equal_conversations``; of an empty string if no conversation ends here).
    No conversation gives no rows.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    strings = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    containers, heads = _burst(strings, most)
    containers = containers.select("container", "path", "conv_id", "copies", "heads", "parent_conv_id")
    nodes = containers.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_sweep_all, f"{_NODES}, heads array<binary>").checkpoint()
    tops = nodes.where("heads is not null")
    nodes = nodes.drop("heads")
    nodes = nodes.union(_head_nodes(heads, tops)) if heads is not None else nodes
    # Most nodes are no conversation's end, and a join would send all of these to one task.
    ends = nodes.where("end_id is not null").join(equal_conversations(paths), "end_id").select(*nodes.columns, "ends_sha256")
    others = nodes.where("end_id is null").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return ends.union(others).drop("end_id")


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of the heads, from the totals of the containers and heads below each."""
    own = (F.col("n_convs") - 1) * F.conv(F.hex("size"), 16, 10).cast("long")
    heads = heads.withColumn("own", own)
    below = tops.select("heads", "n_leaves", "saved_tokens").union(heads.select("heads", F.lit(0), "own"))
    above = below.select(F.size("heads").alias("n"), "n_leaves", "saved_tokens", F.posexplode("heads").alias("at", "container"))
    totals = above.groupBy("container").agg(
        F.count_if(F.col("at") == F.col("n") - 1).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
    )
    rows = heads.join(totals, "container")
    return rows.select(F.col("head_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") + F.col("own")).alias("saved_tokens"), "end_id")
