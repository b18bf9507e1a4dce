"""Removal of lines that repeat across documents, with levelled sorted runs.

The store of known lines is a set of runs.  A run holds line hashes in order,
each with the number of documents seen with it and the largest doc_id among
them.  A new batch of documents adds a run of its own on the lowest level; a
level that fills up is merged into one run on the next level.  To clean
documents, their lines are merge-joined with the runs and only lines without a
match stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlens.llm.documents import packed
from custlens.llm.words import WHITE_SPACE

#: Shorter lines are never removed.
LEAST_CHARACTERS = 20
#: A line is repeated once so many documents hold it.
LEAST_DOCUMENTS = 3
#: Runs on one level that are merged into one of the next.
RUNS_PER_LEVEL = 4
BATCHES = 4


def line_key(line: bytes) -> bytes | None:
    """The hash that equal lines share, or None for a line too short to count."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < LEAST_CHARACTERS or len(line) < 4 * LEAST_CHARACTERS and len(line.decode("utf-8", "replace")) < LEAST_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, keys = [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = set(map(line_key, _lines(text))) - {None}
            keys += own
            docs += [doc_id] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(docs, pa.int64())], ["line", "doc_id"])


def line_keys(docs: DataFrame) -> DataFrame:
    """The distinct line hashes of each document."""
    return docs.select("doc_id", "text").mapInArrow(_keys, "line binary, doc_id long")


class LineRuns:
    """The levelled runs; each is written to the checkpoint folder."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Add a run with the lines of a batch of documents."""
        lines = line_keys(docs).groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        self._put(lines, 0)

    def _put(self, lines: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(lines.sortWithinPartitions("line").checkpoint())
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full), level + 1)

    def repeated(self) -> DataFrame:
        """Lines that enough documents hold, with the largest doc_id of these."""
        return _merged([run for level in self.levels for run in level]).where(F.col("documents") >= LEAST_DOCUMENTS).select("line", "last_doc")


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for doc_id, text, new in zip(batch.column(0), batch.column(1), batch.column(2)):
            lines = _lines(text)
            kept = lines
            if doc_id.is_valid:
                new = {None, *(new.as_py() or ())}
                kept = [line for line in lines if line_key(line) in new]
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        columns = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), batch.column(3)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped", "rest"])


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Keep a line that many documents hold only in the last of them.

    Lines are equal when they differ only in ASCII case and in white space at
    their ends.  A line of at least ``LEAST_CHARACTERS`` characters found in
    ``LEAST_DOCUMENTS`` documents goes from all but the one with the largest
    doc_id, there with all its copies.  ``batches`` ranges of doc_id enter the
    runs one after another; the result doesn't depend on their number.

    Returns doc_id, text (the lines left), n_lines (before), n_dropped and
    rest (a struct of the other columns).  A null text is one empty line.  Rows
    that repeat a doc_id count as documents of their own and lose the same
    lines.  Rows without doc_id count too, and keep all their lines.
    """
    docs = packed(docs)
    cuts = sorted(set(docs.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)))
    runs = LineRuns()
    ranges = zip([None, *cuts], [*cuts, None])
    for low, high in ranges:
        part = F.lit(True) if low is None else F.col("doc_id") >= int(low)
        part = part if high is None else part & (F.col("doc_id") < int(high))
        runs.add(docs.where(part | F.col("doc_id").isNull() if low is None else part))

    lines, repeated = line_keys(docs.where("doc_id is not null")), runs.repeated()
    again = (lines["line"] == repeated["line"]) & (lines["doc_id"] < repeated["last_doc"])
    new = lines.join(repeated, again, "left_anti").groupBy("doc_id").agg(F.collect_set("line").alias("new"))
    schema = StructType().add("doc_id", "long").add("text", "string").add("n_lines", "long").add("n_dropped", "long").add(docs.schema["rest"])
    return docs.join(new, "doc_id", "left").select("doc_id", "text", "new", "rest").mapInArrow(_clean, schema)
