"""Token ids in binary shard files with constant-time access by document key.

A shard is one file, little-endian throughout:

    header     magic "TKS1", bytes per id, documents, ids, buckets (5 x uint32)
    doc_ids    int64 per document, ascending
    offsets    uint64 per document and one more: its first id in the payload
    seeds      uint32 per bucket
    slots      uint32 per distinct doc_id: number of its first document
    prints     uint32 per distinct doc_id: fingerprint of the doc_id
    payload    the ids alone, in document order

``seeds`` is a minimal perfect hash of the distinct doc_ids: a key's bucket
names the seed that sends all keys of the bucket to free slots, and every slot
is used.  The fingerprint tells a stored key from a foreign one.

Beside the shards lies a table with the file name, first and last doc_id of
each.  It leads from a doc_id to the few shards that can hold it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.llm.bpe import byte_characters
from custlens.llm.pieces import PATTERN, PieceIds, special_pattern

MAGIC = int.from_bytes(b"TKS1", "little")
#: A shard is closed once its payload holds so many bytes.
SHARD_BYTES = 8 << 20
_KEYS_PER_BUCKET = 4
NO_ID = -(2**63)
#: The table of shards; readers of the store's folder pass over names that begin like this.
SHARD_TABLE = "_shards"


def _slot(keys: np.ndarray, seed: np.ndarray | int, n: int) -> np.ndarray:
    return words.mix(keys ^ words.mix(np.asarray(seed, np.uint64) + np.uint64(1))) % np.uint64(n)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (words.mix(keys + np.uint64(7)) % np.uint64(buckets)).astype(np.int64)


def _print(keys: np.ndarray) -> np.ndarray:
    return (words.mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """One seed per bucket that together send the distinct keys to distinct slots 0..n-1."""
    n = len(keys)
    buckets = max(1, -(-n // _KEYS_PER_BUCKET))
    seeds, taken = np.zeros(buckets, dtype="<u4"), np.zeros(n, dtype=bool)
    bucket = _bucket(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    tries = np.arange(64, dtype=np.uint64)[:, None]
    for b in np.argsort(edges[:-1] - edges[1:], kind="stable"):  # the fullest first
        own = keys[order[edges[b] : edges[b + 1]]]
        if not len(own):
            break
        first = 0
        while True:
            slots = np.sort(_slot(own, tries + np.uint64(first), n).astype(np.int64), axis=1)
            fits = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if fits.any():
                seeds[b] = first + fits.argmax()
                taken[slots[fits.argmax()]] = True
                break
            first += len(tries)
    return seeds


def pack_shard(doc_ids: np.ndarray, counts: np.ndarray, payload: bytes, width: int) -> bytes:
    """A shard's bytes; documents come in ascending doc_id."""
    keys, first = np.unique(doc_ids, return_index=True)
    keys = keys.view(np.uint64)
    seeds = perfect_hash(keys)
    at = _slot(keys, seeds[_bucket(keys, len(seeds))], len(keys)).astype(np.int64)
    slots, prints = np.empty(len(keys), "<u4"), np.empty(len(keys), "<u4")
    slots[at], prints[at] = first, _print(keys)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
    header = np.array([MAGIC, width, len(doc_ids), len(keys), len(seeds)], "<u4")
    return b"".join([*(x.tobytes() for x in (header, doc_ids.astype("<i8"), offsets, seeds, slots, prints)), payload])


class Shard:
    """Read access to one shard's bytes."""

    def __init__(self, data: bytes):
        magic, width, n, keys, buckets = np.frombuffer(data, "<u4", 5).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = 20
        for name, kind, size in (("doc_ids", "<i8", n), ("offsets", "<u8", n + 1), ("seeds", "<u4", buckets), ("slots", "<u4", keys), ("prints", "<u4", keys)):
            setattr(self, name, np.frombuffer(data, kind, size, at))
            at += getattr(self, name).nbytes
        self.payload = np.frombuffer(data, f"<u{width}", int(self.offsets[-1]), at)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The number of each doc_id's first document, or -1, without a search."""
        keys = np.asarray(doc_ids, dtype=np.int64).view(np.uint64)
        at = _slot(keys, self.seeds[_bucket(keys, len(self.seeds))], len(self.slots)).astype(np.int64)
        return np.where(self.prints[at] == _print(keys), self.slots[at].astype(np.int64), -1)

    def ids(self, document: int) -> np.ndarray:
        return self.payload[int(self.offsets[document]) : int(self.offsets[document + 1])]


_loaded: dict[int, PieceIds] = {}


def _memory(definition: str, width: int) -> PieceIds:
    """The tokenizer and piece memory of this process, kept from task to task."""
    key = hash((definition, width))
    if key not in _loaded:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        marks = special_pattern(special)
        alphabet = str.maketrans(dict(enumerate(byte_characters())))
        tokenize = tokenizer.model.tokenize

        def ids(text: str) -> list[int]:
            # Letters after at most one space are a single word; an ASCII text equals its bytes.
            split = [text] if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()) else PATTERN.findall(text)
            return [t.id for word in split for t in tokenize((word if word.isascii() else word.encode().decode("latin-1")).translate(alphabet))]

        def encode(found: list[str]) -> Iterator[bytes]:
            for piece in found:
                if marks and marks.search(piece):
                    parts = marks.split(piece)
                    own = [i for k, part in enumerate(parts) for i in ([special[part]] if k % 2 else ids(part))]
                else:
                    own = ids(piece)
                yield array("H" if width == 2 else "I", own).tobytes()

        _loaded.clear()
        _loaded[key] = PieceIds(encode, f"<u{width}", remembered=1_000_000)
    return _loaded[key]


def _shards(definition, width: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(definition.value, width)
        parts: list[tuple[np.ndarray, np.ndarray, bytes]] = []
        held = 0

        def close() -> pa.RecordBatch:
            doc_ids, counts, payload = zip(*parts)
            shard = pack_shard(np.concatenate(doc_ids), np.concatenate(counts), b"".join(payload), width)
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.binary())], ["shard"])

        for batch in batches:
            for start, stop in words.slices(batch.column(1)):
                ids, ends = memory.encode(batch.column(1)[start:stop])
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                doc_ids, first = batch.column(0)[start:stop].to_numpy(), 0
                while first < len(doc_ids):
                    reached = held + width * (ends[first + 1 :] - ends[first])
                    last = min(first + 1 + int(np.searchsorted(reached, SHARD_BYTES)), len(doc_ids))
                    parts.append((doc_ids[first:last], np.diff(ends[first : last + 1]), ids[ends[first] : ends[last]].tobytes()))
                    held, first = int(reached[last - first - 1]), last
                    if held >= SHARD_BYTES:
                        yield close()
                        parts, held = [], 0
        if parts:
            yield close()

    return run


def write_tokens(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode whole texts and write their ids as shard files in ascending doc_id order.

    Reads ``doc_id`` and ``text``; ``definition`` is the JSON of a byte-level
    BPE tokenizer and ``end_id`` closes every document.  A null text is empty.
    Rows that share a doc_id lie next to each other, and the index leads to the
    first.  A null doc_id is stored as the least 64-bit integer, before all
    others.  ``path`` must not exist yet.
    """
    size = 1 + max(json.loads(definition)["model"]["vocab"].values())
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(_shards(shared, width, end_id), "shard binary")
    # The text writer stores a value's bytes as they are, one shard a file, and adds a line end that readers pass over.
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    _files(docs.sparkSession, path).mapInArrow(_ranges, "file string, first_id long, last_id long").write.parquet(f"{path}/{SHARD_TABLE}")


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select("path", "content")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = [Shard(content.as_buffer()).doc_ids[[0, -1]].tolist() for content in batch.column(1)]
        first, last = zip(*ends) if ends else ((), ())
        names = [path.rsplit("/", 1)[1] for path in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["file", "first_id", "last_id"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            task, part = map(int, re.search(r"part-(\d+)-.*-c(\d+)", path).groups())
            shard = Shard(content.as_buffer())
            first = shard.find(shard.doc_ids)
            if (first < 0).any() or (shard.doc_ids[first] != shard.doc_ids).any():
                raise ValueError(f"the index of {path} doesn't fit its documents")
            # Rows that share a doc_id follow the first one.
            number = first + np.arange(len(first)) - np.searchsorted(shard.doc_ids, shard.doc_ids)
            ids = [shard.ids(k).astype("<u4").tobytes() for k in number.tolist()]
            columns = [pa.array(np.full(len(ids), x)) for x in (task, part)]
            columns += [pa.array(shard.doc_ids), pa.array(shard.offsets[number].astype(np.int64)), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["task", "part", "doc_id", "offset", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store, found through its shard's index.

    Returns task and part (a shard's place in the store's order), doc_id,
    offset (ids of the shard before the document) and ids (packed as
    little-endian unsigned 32-bit integers).
    """
    rows = _files(spark, path).mapInArrow(_read, "task long, part long, doc_id long, offset long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, wanted in zip(batch.column(0), batch.column(1)):
            shard, wanted = Shard(content.as_buffer()), wanted.values.to_numpy()
            first = shard.find(wanted)
            found = []
            for doc_id, k in zip(wanted.tolist(), first.tolist()):
                # Rows that share a doc_id follow the first one.
                while 0 <= k < len(shard.doc_ids) and shard.doc_ids[k] == doc_id:
                    found.append((doc_id, shard.ids(k).astype("<u4").tobytes()))
                    k += 1
            doc_ids, ids = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def find_tokens(wanted: DataFrame, path: str) -> DataFrame:
    """The stored documents whose ``doc_id`` is among the wanted ones, as doc_id and ids (like ``read_tokens``).

    Only shards whose range holds a wanted doc_id are opened, and their index
    leads to the documents.  A null doc_id finds those stored without one.
    """
    spark = wanted.sparkSession
    doc_ids = wanted.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")).distinct()
    shards = spark.read.parquet(f"{path}/{SHARD_TABLE}")
    # One short row for each shard.
    asked = doc_ids.join(F.broadcast(shards), F.col("doc_id").between(F.col("first_id"), F.col("last_id")))
    asked = asked.groupBy("file").agg(F.collect_list("doc_id").alias("wanted")).checkpoint()
    names = [f"{path}/{row.file}" for row in asked.select("file").collect()]
    if not names:
        return spark.createDataFrame([], "doc_id long, ids binary")
    files = _files(spark, names).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    rows = files.join(asked, "file").select("content", "wanted").mapInArrow(_look_up, "doc_id long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each row's, to rows with ``n_tokens`` of ``read_tokens``."""
    shards = rows.groupBy("task", "part").agg(F.sum("n_tokens").alias("n"))
    tasks = shards.groupBy("task").agg(F.sum("n").alias("n"))
    # One row for each writing task.
    before_task = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_part = F.coalesce(F.sum("n").over(Window.partitionBy("task").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = shards.withColumn("before_part", before_part).join(tasks.select("task", before_task.alias("before_task")), "task")
    bases = bases.select("task", "part", (F.col("before_part") + F.col("before_task")).alias("base"))
    return rows.join(bases, ["task", "part"]).withColumn("start", F.col("base") + F.col("offset")).drop("base")
