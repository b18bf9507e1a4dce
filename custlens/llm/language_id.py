"""Language identification with a byte convolutional network.

A text's UTF-8 bytes are cut into windows of fixed length.  Filters of several
widths slide over each window, the largest response of every filter is kept,
and a softmax layer turns these into language probabilities.  The windows of a
text vote with their log-probabilities.  The network is trained with numpy on
a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm import words

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Training reads at most so many texts of each language, and a stretch of so many characters of each.
ROWS_PER_LANGUAGE = 2000
CHARACTERS_PER_ROW = 512
CROPS_PER_ROW = 4
BATCH = 128
STEPS = 1200
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_BLOCK = 128
#: Byte codes: ASCII case is folded, digits are one code and so are control characters; 0 is padding.
CODES = words.LOWER.copy()
CODES[:32], CODES[ord("0") : ord("9") + 1] = ord(" "), ord("0")


@dataclass
class ByteNetwork:
    """Filters as one table of byte weights per offset, and the softmax layer over them."""

    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    dense: np.ndarray  # (filters of all widths + 1, languages)

    def features(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each window (a column of bytes), and where it begins."""
        best, at = [], []
        for table in self.filters:
            n = len(windows) - len(table) + 1
            response = table[0].take(windows[:n], axis=0, mode="clip")
            for k in range(1, len(table)):
                response += table[k].take(windows[k : k + n], axis=0, mode="clip")
            best.append(response.max(axis=0))
            if where:
                at.append(response.argmax(axis=0))
        return np.tanh(np.concatenate(best, axis=1)), at

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.dense[:-1] + self.dense[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language, and its probability."""
        chosen, score = [], []
        for start, stop in words.slices(texts):
            data, offsets = words.text_bytes(texts[start:stop])
            step = WINDOW - max(WIDTHS) + 1  # no run of bytes is lost between two windows
            sizes = np.diff(offsets)
            counts = np.maximum(1, -(-(sizes - max(WIDTHS) + 1) // step))
            text = np.repeat(np.arange(len(sizes)), counts)
            turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = offsets[text] + turn * step
            padded = np.append(CODES[data], np.zeros(WINDOW, np.uint8))
            votes = np.empty((len(text), len(self.languages)), dtype=np.float32)
            for k in range(0, len(text), _BLOCK):
                at = begin[k : k + _BLOCK] + np.arange(WINDOW)[:, None]
                inside = at < offsets[text[k : k + _BLOCK] + 1]
                votes[k : k + _BLOCK] = self.log_probabilities(self.features(np.where(inside, padded[np.minimum(at, len(padded) - 1)], 0))[0])
            # A window counts by its share of the text's bytes.
            weight = np.minimum(WINDOW, offsets[text + 1] - begin)[:, None] / WINDOW
            firsts = np.cumsum(counts) - counts
            total = np.add.reduceat(votes * weight, firsts) if len(text) else votes
            total = np.exp(total - total.max(axis=1, keepdims=True))
            total /= total.sum(axis=1, keepdims=True)
            chosen.append(total.argmax(axis=1))
            score.append(total.max(axis=1))
        return np.concatenate(chosen), np.concatenate(score)


def train(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts with Adam on random crops of them."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.repeat(np.searchsorted(languages, labels), CROPS_PER_ROW)
    windows = np.zeros((len(target), WINDOW), dtype=np.uint8)
    for i, text in enumerate(t for t in texts for _ in range(CROPS_PER_ROW)):
        data = CODES[np.frombuffer(text.encode(), np.uint8)]
        size = min(len(data), int(rng.integers(8, 2 * WINDOW)), WINDOW)
        at = int(rng.integers(0, len(data) - size + 1))
        windows[i, :size] = data[at : at + size]
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS], rng.normal(0, 0.3, (total + 1, len(languages))).astype(np.float32))
    weights = [*net.filters, net.dense]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(target), BATCH)
        seen, at = net.features(windows[pick].T, where=True)
        slope = np.exp(net.log_probabilities(seen))
        slope[np.arange(len(pick)), target[pick]] -= 1
        slope /= len(pick)
        inner = (slope @ net.dense[:-1].T) * (1 - seen**2)
        slopes = []
        for n, (table, place) in enumerate(zip(net.filters, at)):
            own = np.zeros_like(table)
            part = inner[:, n * FILTERS : (n + 1) * FILTERS]
            for offset in range(len(table)):
                np.add.at(own[offset], (windows[pick][np.arange(len(pick))[:, None], place + offset], np.arange(FILTERS)), part)
            slopes.append(own)
        slopes.append(np.concatenate([seen.T @ slope, slope.sum(axis=0, keepdims=True)]))
        rate = 0.01 * (1 - step / STEPS) + 0.0005
        for weight, (mean, square), g in zip(weights, moments, slopes):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_texts(docs: DataFrame) -> DataFrame:
    """The rows to learn from: those with a ``lang`` and any ``text``."""
    return docs.where("lang is not null and length(text) > 0")


def labelled_sample(docs: DataFrame) -> DataFrame:
    """A bounded sample of ``text`` and ``lang``: a stretch of up to ``ROWS_PER_LANGUAGE`` different texts of each language.

    They are the texts with the least hashes.  A limit on the hash, set by the
    number of texts in the language, passes about twice as many as needed, so
    no task gathers a frequent language.
    """
    key = F.xxhash64("text")
    begin = F.pmod(key, F.greatest(F.length("text") - CHARACTERS_PER_ROW, F.lit(1))) + 1
    labelled = labelled_texts(docs).select("lang", key.alias("key"), "text")
    # One row per language, and the sample that the caller collects has up to ROWS_PER_LANGUAGE of them.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    low = F.col("key") / 2.0**64 + 0.5 < 2 * ROWS_PER_LANGUAGE / F.col("texts")
    rows = labelled.join(F.broadcast(sizes), "lang").where(low).select("lang", "key", F.substring("text", begin.cast("int"), F.lit(CHARACTERS_PER_ROW)).alias("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    different = rows.groupBy("lang", "key").agg(F.min("text").alias("text"))
    return different.withColumn("turn", turn).where(F.col("turn") <= ROWS_PER_LANGUAGE).select("text", "lang").orderBy("lang", "turn")


def language_of(text: Column, labelled: DataFrame) -> Column:
    """The language of each whole text, as a struct of lang_pred and score (0 to 1).

    ``labelled`` holds ``text`` and ``lang`` to learn from; a null in either is
    passed over.  A null text, one without letters, and every text when there
    is nothing to learn from are ``UNDETERMINED`` with score 0.
    """
    sample = labelled_sample(labelled).collect()
    net = train([r.text for r in sample], [r.lang for r in sample]) if sample else None
    shared = labelled.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = np.array([bool(shared.value and t.is_valid and _LETTER.search(t.as_py())) for t in texts], dtype=bool)
        names, scores = np.full(len(known), UNDETERMINED, dtype=object), np.zeros(len(known))
        if known.any():
            chosen, score = shared.value.predict(texts)
            names[known], scores[known] = np.array(shared.value.languages, dtype=object)[chosen[known]], score[known]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (see ``language_of``)."""
    return docs.select(F.col("doc_id").cast("long"), language_of(F.col("text"), labelled).alias("named")).select("doc_id", "named.*")
