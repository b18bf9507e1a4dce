"""Byte-level BPE encoding and decoding with a pair occurrence index.

All distinct pieces of a batch are merged together.  The index maps each
mergeable pair to its positions over all pieces.  Pairs are taken in ascending
rank, every occurrence of a pair is merged in one step, and only the lists of
pairs next to a merge change.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.llm.pieces import PATTERN, PieceIds, special_pattern


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary with its merges, read from tokenizer JSON."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.special_pattern = special_pattern(self.special)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes = [b""] * self.size
        for token, i in vocabulary.items():
            self.token_bytes[i] = token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.first = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int32)
        left = np.array([vocabulary[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocabulary[b] for _, b in merges], dtype=np.int64)
        self.left, self.right = left, right
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        keys = left * self.size + right
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.rank_of], np.iinfo(np.int64).max)
        # Small integers sort fastest.
        self.rank_of = np.append(self.rank_of, 0).astype(np.min_scalar_type(len(merges)))

    def encode_words(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin, with the end added."""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begins = np.concatenate([[0], np.cumsum(sizes)])
        # One cell for each byte, and a closed one (-1) that the last word's end leads to.
        ids = np.append(self.first[np.frombuffer(b"".join(found), np.uint8)], np.int32(-1))
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        after[begins[1:][sizes > 0] - 1] = len(ids) - 1
        before[begins[:-1][sizes > 0]] = len(ids) - 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Put the pairs that begin at these positions into the index."""
            x, y = ids[at], ids[after[at]]
            key = x.astype(np.int64) * self.size + y
            place = np.searchsorted(self.keys, key)
            good = (self.keys[place] == key) & (x >= 0) & (y >= 0)
            rank, at = self.rank_of[place[good]], at[good]
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                rank, at = rank[order], at[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            edges = [0, *cuts.tolist(), len(rank)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a < b:
                    r = int(rank[a])
                    if r in index:
                        index[r].append(at[a:b])
                    else:
                        index[r] = [at[a:b]]
                        heapq.heappush(active, r)

        enter(np.arange(len(ids) - 1, dtype=np.int32))
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(ids[at] == self.left[r]) & (ids[after[at]] == self.right[r])]
            if len(at) > 1:
                at.sort()
                at = at[np.append(True, at[1:] != at[:-1])]
                if self.left[r] == self.right[r]:  # in a run of one token, every second pair
                    begins_run = np.append(True, after[at[:-1]] != at[1:])
                    turn = np.arange(len(at))
                    at = at[(turn - np.maximum.accumulate(np.where(begins_run, turn, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            ids[at], ids[gone], after[at] = self.merged[r], -1, beyond
            before[beyond] = at
            before[-1] = -1
            previous = before[at]
            enter(np.concatenate([previous[previous < len(ids) - 1], at]))
        alive = ids[:-1] >= 0
        return ids[:-1][alive], np.concatenate([[0], np.cumsum(alive)])[begins]

    def encode_pieces(self, found: list[str]) -> Iterator[bytes]:
        """Each piece's ids as packed 32-bit integers."""
        split, counts = [], []
        special = self.special_pattern if self.special_pattern and self.special_pattern.search("\0".join(found)) else None
        for piece in found:
            own = [""] if special and special.search(piece) else PATTERN.findall(piece)
            split += own
            counts.append(len(own))
        ids, begins = self.encode_words([w.encode() for w in split])
        packed = ids.astype("<u4").tobytes()
        edges = (4 * begins[np.cumsum([0, *counts])]).tolist()
        for piece, a, b in zip(found, edges, edges[1:]):
            yield packed[a:b] if a < b or not piece else self._around_special(piece)

    def _around_special(self, piece: str) -> bytes:
        parts = self.special_pattern.split(piece)
        plain = list(self.encode_pieces(parts[::2]))
        marks = [self.special[mark].to_bytes(4, "little") for mark in parts[1::2]]
        return b"".join(x for pair in zip(plain, [*marks, b""]) for x in pair)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


#: Bytes of text whose new pieces are merged together.
SLICE_BYTES = 4 << 20

_loaded: dict[int, tuple[ByteBpe, PieceIds]] = {}


def _load(definition: str) -> tuple[ByteBpe, PieceIds]:
    """The vocabulary of this process, kept from task to task, and its piece memory."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        bpe = ByteBpe(definition)
        _loaded[key] = bpe, PieceIds(bpe.encode_pieces)
    return _loaded[key]


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Reads ``doc_id`` and ``text``; ``definition`` is the JSON of a byte-level
    BPE tokenizer.  Returns doc_id, ids (array of int), decoded (the text that
    the ids stand for) and exact (whether that is the text) per row.  Null and
    empty texts have no ids.  Special tokens are recognised in texts and none
    are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, memory = _load(shared.value)
        for batch in batches:
            for start, stop in words.slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1)[start:stop]
                ids, ends = memory.encode(texts)
                decoded = pa.array([bpe.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], lists, decoded, pc.equal(decoded, texts.fill_null(""))], ["doc_id", "ids", "decoded", "exact"])
        memory.forget()  # the process may go on to other work

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, decoded string, exact boolean")
