"""Text probabilities from a log-bilinear neural language model.

Every word belongs to one of ``CLASSES`` classes by its hash.  The model gives
the probability of the next word's class after the two words before it; the
word's share of its class comes from counts.  So no word is left out, and the
probabilities of all words, the unseen included, sum to one.

The network is trained by noise-contrastive estimation: it learns to tell the
classes that follow from ones drawn at random.  Each task trains on its own
texts, and the weights of all tasks are averaged after every epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm import words

CLASS_BITS = 9
CLASSES = 1 << CLASS_BITS
DIMENSIONS = 16
#: Random classes that each training step compares with the true ones.
NOISE = 32
STEP_TOKENS = 4096
EPOCHS = 2
RATE = 0.01
#: Words that make up more than one token in so many are known to all tasks, so there are at most as many.
FREQUENT = 1 << 18
#: Tasks that add up the weights of all others.
MERGERS = 16
#: The token that closes a text.
END = np.uint64(0)
_START = CLASSES

Weights = tuple[np.ndarray, ...]  # one and two words before: (classes + 1, dimensions); next class: (classes, dimensions); bias


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lower-cased words, with ``END`` after each text, and the number of tokens of each text."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, offsets, words.NOT_WHITE)
    sizes = np.diff(first) + 1
    out = np.full(sizes.sum(), END)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = words.word_hashes(words.LOWER[data], starts, ends)
    return out, sizes


def _classes(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _before(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before each, within its text."""
    one, two = (np.concatenate([np.full(k, _START), classes])[: len(classes)] for k in (1, 2))
    firsts = np.cumsum(sizes) - sizes
    one[firsts] = two[firsts] = _START
    two[firsts[sizes > 1] + 1] = _START
    return one, two


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in words.slices(batch.column(0), 4 * words.SLICE_BYTES):
            found, n = np.unique(tokens(batch.column(0)[start:stop])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (by hash) occurs in all rows of ``text``."""
    return texts.select(F.col("text").cast("string")).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def initial_weights(class_counts: np.ndarray, seed: int = 3) -> Weights:
    """Small random vectors; the biases alone give the frequencies of the classes."""
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in (CLASSES + 1, CLASSES + 1, CLASSES)]
    return *tables, np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32)


class Trainer:
    """Adam on the noise-contrastive loss."""

    def __init__(self, weights: Weights, noise: np.ndarray, epoch: int, seed: int):
        self.weights = [w.copy() for w in weights]
        self._moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        self._log_noise = np.log(noise * NOISE).astype(np.float32)
        self._sums = np.cumsum(noise)
        self._rng, self._steps, self._epoch = np.random.default_rng(seed), 0, epoch
        self.seen = 0

    def step(self, one: np.ndarray, two: np.ndarray, following: np.ndarray) -> None:
        before1, before2, after, bias = self.weights
        context = before1.take(one, axis=0) + before2.take(two, axis=0)
        drawn = np.minimum(np.searchsorted(self._sums, self._rng.random(NOISE) * self._sums[-1]), CLASSES - 1)
        own = after.take(following, axis=0)
        true = np.einsum("ij,ij->i", context, own) + bias[following] - self._log_noise[following]
        false = context @ after[drawn].T + bias[drawn] - self._log_noise[drawn]
        slope_true = -1 / (1 + np.exp(np.minimum(true, 50)))
        slope_false = 1 / (1 + np.exp(-np.maximum(false, -50)))
        towards = slope_true[:, None] * own + slope_false @ after[drawn]
        slopes = [_scatter(one, towards, CLASSES + 1), _scatter(two, towards, CLASSES + 1), _scatter(following, slope_true[:, None] * context, CLASSES), np.bincount(following, slope_true, CLASSES)]
        np.add.at(slopes[2], drawn, slope_false.T @ context)
        np.add.at(slopes[3], drawn, slope_false.sum(axis=0))
        self._steps, self.seen = self._steps + 1, self.seen + len(one)
        rate = RATE / (1 + self._epoch) / (1 + self._steps / 500) ** 0.5
        for weight, (mean, square), slope in zip(self.weights, self._moments, slopes):
            slope = (slope / len(one)).astype(np.float32)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**self._steps)) / (np.sqrt(square / (1 - 0.99**self._steps)) + 1e-7)


def _scatter(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the values by row number."""
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1)


def _train(shared, noise: np.ndarray, epoch: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(shared.value, noise, epoch, epoch)
        for batch in batches:
            for start, stop in words.slices(batch.column(0)):
                found, sizes = tokens(batch.column(0)[start:stop])
                classes = _classes(found)
                one, two = _before(classes, sizes)
                for k in range(0, len(classes), STEP_TOKENS):
                    trainer.step(*(x[k : k + STEP_TOKENS] for x in (one, two, classes)))
        yield _weights_row([w * np.float64(trainer.seen) for w in trainer.weights], trainer.seen)

    return run


def _weights_row(weights: list[np.ndarray], seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.concatenate([w.ravel() for w in weights]).astype(np.float64).tobytes()], pa.binary()), pa.array([seen])], ["weights", "seen"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = 0.0, 0
    for batch in batches:
        for own, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total, seen = total + np.frombuffer(own), seen + n
    if seen:
        yield _weights_row([total], seen)


def train(texts: DataFrame, class_counts: np.ndarray) -> Weights:
    """Weights learned from all rows of ``text``."""
    weights, noise = initial_weights(class_counts), (class_counts + 1) / (class_counts + 1).sum()
    texts = texts.select(F.col("text").cast("string"))
    for epoch in range(EPOCHS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        parts = texts.mapInArrow(_train(shared, noise, epoch), "weights binary, seen long").repartition(MERGERS).mapInArrow(_add, "weights binary, seen long").collect()
        if parts:
            flat = sum(np.frombuffer(p.weights) for p in parts) / sum(p.seen for p in parts)
            cuts = np.cumsum([w.size for w in weights])[:-1]
            weights = tuple(x.reshape(w.shape).astype(np.float32) for x, w in zip(np.split(flat, cuts), weights))
    return weights


def log_normalisers(weights: Weights) -> np.ndarray:
    """The logarithm of the sum over all classes, for every pair of classes before."""
    before1, before2, after, bias = weights
    out = np.empty((CLASSES + 1, CLASSES + 1), dtype=np.float32)
    for k, own in enumerate(before1):
        scores = (own + before2) @ after.T + bias
        top = scores.max(axis=1, keepdims=True)
        out[k] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
    return out


def class_log_probabilities(weights: Weights, normalisers: np.ndarray, one: np.ndarray, two: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class's probability after the two before it."""
    before1, before2, after, bias = weights
    return np.einsum("ij,ij->i", before1.take(one, axis=0) + before2.take(two, axis=0), after.take(following, axis=0)) + bias[following] - normalisers[one, two]


def _score(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, normalisers, frequent, counts, class_sizes = shared.value
        log_counts, log_sizes = np.log10(counts + 1.0), np.log10(class_sizes)
        for batch in batches:
            for start, stop in words.slices(batch.column(1)):
                found, sizes = tokens(batch.column(1)[start:stop])
                classes = _classes(found)
                text = np.repeat(np.arange(len(sizes)), sizes)
                chance = class_log_probabilities(weights, normalisers, *_before(classes, sizes), classes) / np.log(10) - log_sizes[classes]
                at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                known = frequent[at] == found
                total = lambda values, where=slice(None): np.bincount(text[where], values, len(sizes))
                rare, owner = found[~known], text[~known]
                order = np.lexsort((rare, owner))
                rare, owner = rare[order], owner[order]
                firsts = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1]))[: len(rare)])
                edges = pa.array(np.searchsorted(owner[firsts], np.arange(len(sizes) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (rare[firsts].view(np.int64), np.diff(np.append(firsts, len(rare))))]
                columns = [batch.column(0)[start:stop], *map(pa.array, (sizes, total(counts[at[known]] > 0, known).astype(np.int64), total(log_counts[at[known]], known), total(chance))), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "log_counts", "log_classes", "rare", "times"])

    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The probability of every whole text, from word frequencies and from the neural model.

    ``docs`` has ``doc_id`` and ``text``, ``training`` has ``text``.  Tokens are
    words in lower case (ASCII) between white space, and one end a text.  A null
    text is empty.  Repeated rows are scored, and learned from, one by one.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 of the text's probability under word frequencies with one
    added to each count) and score (the same under the model).  Without any
    training text all words are equally unseen.
    """
    counts = word_counts(training).checkpoint()
    # One row a class, and at most FREQUENT words.
    by_class = counts.groupBy(F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    class_counts, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class:
        class_counts[row["class"]], class_words[row["class"]] = row.n, row.words
    n, vocabulary = sum(row.n for row in by_class), sum(row.words for row in by_class)
    often = (F.col("n") > n / FREQUENT) | (F.col("word") == int(END))  # every text has an end
    frequent = counts.where(often).toArrow()
    names, times = (frequent[c].to_numpy() for c in ("word", "n")) if n else (np.zeros(1, np.int64), np.zeros(1))
    names = names.view(np.uint64)
    order = np.argsort(names)

    weights = train(training, class_counts)
    shared = docs.sparkSession.sparkContext.broadcast((weights, log_normalisers(weights), names[order], times[order], class_counts + class_words + 1))
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<long>, times array<long>"
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_score(shared), schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # No word in this join makes up more than one training token in FREQUENT.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    found = rare.join(counts.where(~often), "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"))
    rows = scored.drop("rare", "times").join(found, "row", "left").na.fill(0, ["more", "more_log"])
    log_counts = F.col("log_counts") + F.col("more_log")
    return rows.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n + vocabulary + 1))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )
