"""Passages of benchmark items inside documents, found by Wu-Manber search.

The search runs over words.  A pattern is 13 consecutive words of an item; an
item of fewer words is one pattern.  The last two words of the current
position index a table of safe shifts, which mostly skips to a position far
ahead.  Where no shift is safe, the bucket of patterns with that ending is
compared word for word.  A batch's texts are cut into many short lanes that
overlap by a pattern, and each step moves all lanes at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm import words

WIDTH = 13
#: Bytes of item text whose patterns are searched in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20
_SHIFT_BITS = 18
_LANE_WORDS = 256

FOUND = "doc_id long, text_key long, n_words long, spans array<struct<first:long,end:long>>, items array<string>"


class Patterns:
    """Patterns of one length with their shift table and ending buckets."""

    def __init__(self, runs: np.ndarray, items: np.ndarray):
        self.length = runs.shape[1]
        self.block = min(2, self.length)
        ends = self._blocks(runs, np.full(len(runs), self.length - 1), np.arange(len(runs)))
        order = np.argsort(ends, kind="stable")
        self.runs, self.items, self.ends = runs[order], items[order], ends[order]
        self.shift = np.full(1 << _SHIFT_BITS, self.length - self.block + 1, dtype=np.int64)
        for at in range(self.block - 1, self.length):
            key = self._blocks(runs, np.full(len(runs), at), np.arange(len(runs)))
            self.shift[key] = np.minimum(self.shift[key], self.length - 1 - at)

    def _blocks(self, hashes: np.ndarray, at: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        """The table index of the block of words that ends at each position."""
        pick = (lambda i: hashes[i]) if row is None else (lambda i: hashes[row, i])
        key = pick(at)
        if self.block == 2:
            key = key * np.uint64(3) + pick(at - 1)
        return (words.mix(key) >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and pattern of every occurrence that lies within one text."""
        sizes = np.diff(first)
        long_enough = np.flatnonzero(sizes >= self.length)
        lanes = -(-(sizes[long_enough] - self.length + 1) // _LANE_WORDS)
        text = np.repeat(long_enough, lanes)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = first[text] + self.length - 1 + turn * _LANE_WORDS
        stop = np.minimum(at + _LANE_WORDS, first[text + 1])
        hits = []
        while len(at):
            shift = self.shift[self._blocks(hashes, at)]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(hits) if hits else np.empty(0, dtype=np.int64)
        ends = self._blocks(hashes, at)
        low, high = np.searchsorted(self.ends, ends, "left"), np.searchsorted(self.ends, ends, "right")
        found_at, found = [], []
        while len(at):  # the next pattern of each bucket
            same = np.ones(len(at), dtype=bool)
            for k in range(self.length):
                same[same] = hashes[at[same] - k] == self.runs[low[same], -1 - k]
            found_at.append(at[same])
            found.append(low[same])
            low = low + 1
            more = low < high
            at, low, high = at[more], low[more], high[more]
        return (np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (found_at, found))


def patterns(items: list[tuple[str, str]]) -> list[Patterns]:
    """Search tables of the (item_id, text) pairs, one for each pattern length."""
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in items:
        hashes = _words(pa.array([text], pa.string()))[0]
        length = min(WIDTH, len(hashes))
        if length:
            runs, names = by_length.setdefault(length, ([], []))
            windows = np.unique(np.lib.stride_tricks.sliding_window_view(hashes, length), axis=0)
            runs.append(windows)
            names += [item] * len(windows)
    return [Patterns(np.concatenate(runs), np.array(names, dtype=object)) for runs, names in by_length.values()]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends, first = words.word_spans(data, offsets, words.ALPHANUMERIC)
    return words.word_hashes(data, starts, ends), first


def _found(texts: pa.Array, tables: list[Patterns]) -> Iterator[tuple]:
    for start, stop in words.slices(texts):
        hashes, first = _words(texts[start:stop])
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        items: dict[int, set] = {}
        for table in tables:
            last, which = table.search(hashes, first)
            np.add.at(cover, last - table.length + 1, 1)
            np.add.at(cover, last + 1, -1)
            for text, item in zip(np.searchsorted(first, last, "right") - 1, table.items[which]):
                items.setdefault(int(text), set()).add(item)
        hit = np.cumsum(cover[:-1]) > 0
        for text in range(stop - start):
            a, b = int(first[text]), int(first[text + 1])
            spans = []
            if text in items:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].view(np.int8), [0]])))
                spans = [{"first": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)]
            yield b - a, spans, sorted(items.get(text, ()))


def _search(tables) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            n, hit, items = zip(*_found(batch.column(1), tables.value)) if batch.num_rows else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(hit, spans), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["doc_id", "text_key", "n_words", "spans", "items"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row.item, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _joined(found: list[DataFrame]) -> DataFrame:
    """The findings of all blocks in one row for each document row."""
    rows = reduce(DataFrame.union, found).groupBy("doc_id", "text_key", "n_words")
    rows = rows.agg(
        F.count("*").alias("rows"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    merged = """aggregate(spans, cast(array() as array<struct<first:bigint,end:bigint>>), (done, s) ->
        if(size(done) > 0 and done[size(done) - 1].end >= s.first,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'first', done[size(done) - 1].first, 'end', greatest(done[size(done) - 1].end, s.end)))),
           concat(done, array(s))))"""
    copies = F.explode(F.sequence(F.lit(1), (F.col("rows") / len(found)).cast("int")))
    return rows.select("doc_id", "text_key", "n_words", F.expr(merged).alias("spans"), "items", copies.alias("copy")).drop("copy")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark.  Words are runs of ASCII letters, digits and non-ASCII
    characters; ASCII case doesn't count.  Returns, per document row: doc_id,
    n_words, spans (numbers of the first and past-the-end word of each covered
    stretch) and items (ids of the items found, sorted as strings).  Null and
    wordless texts match nothing, on either side; rows that repeat an item_id
    count as one item, and those without an id are left out.

    The patterns of at most ``BLOCK_BYTES`` of item text are sent to the
    executors at a time.  A larger benchmark is searched block by block, and
    each document's findings are joined.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_key", F.xxhash64("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).dropna()
    sc = docs.sparkSession.sparkContext
    blocks = [patterns(block) for block in _blocks(items)] or [[]]
    found = [docs.mapInArrow(_search(sc.broadcast(tables)), FOUND) for tables in blocks]
    return (found[0] if len(found) == 1 else _joined(found)).drop("text_key")
