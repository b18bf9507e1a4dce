"""Quality rules: repetition and symbol counts, and likeness to trusted texts.

Likeness compares two multinomials over hashed byte n-grams, one of trusted
texts and one of the whole corpus.  A text's score is the mean log-likelihood
ratio of its n-grams.  Texts that score below nearly all trusted ones fail;
that threshold comes from trusted texts that the multinomial hasn't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm import words

NGRAM = 3
BUCKET_BITS = 16
#: The trusted counts are smoothed with the corpus distribution, as if it added so many n-grams a bucket.
SMOOTHING = 1.0
#: Neutral n-grams added to each text, so that short ones need strong evidence to fail.
NEUTRAL = 50
#: The share of unseen trusted texts that the threshold may reject.
REJECTED_TRUSTED = 0.005
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each n-gram that lies within one text, and the number of that text."""
    hashes = words.window_hashes(words.mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[data], NGRAM)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[NGRAM - 1 :] == text[: len(hashes)]
    return (hashes[whole] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), text[: len(hashes)][whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for batch in batches:
        for start, stop in words.slices(batch.column(0)):
            counts += np.bincount(_ngrams(*words.text_bytes(batch.column(0)[start:stop]))[0], minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each n-gram bucket over all rows of ``text``; the driver gets one sum a bucket."""
    counts = np.zeros(1 << BUCKET_BITS)
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio of each bucket."""
    corpus = (corpus + 1) / (corpus + 1).sum()
    trusted = trusted + SMOOTHING * len(corpus) * corpus
    return np.log(trusted / trusted.sum() / corpus)


def _repeats(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which entries equal another one of the same text."""
    keys = words.mix(hashes ^ words.mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns ``_STATS`` of each text."""
    n = len(offsets) - 1
    starts, ends, first = words.word_spans(data, offsets, words.NOT_WHITE)
    character = (data & 0xC0) != 0x80
    word_chars = words.per_text(character & words.NOT_WHITE[data], offsets)

    breaks = np.ones(256, dtype=bool)
    breaks[ord("\n")] = False
    line_starts, line_ends, first_line = words.word_spans(data, offsets, breaks)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(n), np.diff(first_line))[filled]
    lines = words.word_hashes(data, line_starts[filled], line_ends[filled])
    distinct = np.unique(words.mix(lines ^ words.mix(line_text.astype(np.uint64))), return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[distinct], minlength=n)

    text = np.repeat(np.arange(n), np.diff(first))
    runs = words.window_hashes(words.word_hashes(data, starts, ends), REPEAT_WIDTH)
    at = np.flatnonzero(text[REPEAT_WIDTH - 1 :] == text[: len(runs)])
    at = at[_repeats(runs[at], text[at])]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    cover[at] += 1
    cover[at + REPEAT_WIDTH] -= 1
    repeated = words.per_text(np.cumsum(cover[:-1]) > 0, first)
    return [np.diff(first), word_chars, words.per_text(_SYMBOL[data], offsets), dup_lines, repeated]


def _score(ratios) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in words.slices(batch.column(1)):
                data, offsets = words.text_bytes(batch.column(1)[start:stop])
                bucket, text = _ngrams(data, offsets)
                total, size = (np.bincount(text, w, minlength=stop - start) for w in (ratios.value[bucket], None))
                columns = [pa.array(x.astype(np.int64)) for x in text_statistics(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *columns, pa.array(total / (size + NEUTRAL))], ["doc_id", *_STATS, "score"])

    return run


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count signs of poor text and compare every text with trusted ones.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of
    texts known to be good.  Half of these, chosen by a hash of the id, make
    the trusted multinomial and the others set the threshold.  Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words (words in runs of five that occur twice or more),
    base_failed, score and kept.  Null and empty texts have no words and fail.
    When no trusted text is left to set a threshold, the score rejects nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    trusted = trusted.select(F.col("doc_id").cast("long")).dropna().distinct()
    learns = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    # The ids grow with the corpus, so they are never broadcast.
    learned = docs.join(trusted.where(learns).hint("merge"), "doc_id", "left_semi")
    ratios = log_ratios(ngram_counts(learned), ngram_counts(docs))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    scored = docs.mapInArrow(_score(shared), f"doc_id long, {', '.join(f'{c} long' for c in _STATS)}, score double")
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    scored = scored.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated).checkpoint()

    # A histogram in thousandths is small at any size and doesn't depend on the order of rows.
    unseen = scored.where(~F.col("base_failed")).join(trusted.where(~learns), "doc_id", "left_semi")
    bins = sorted(unseen.groupBy(F.floor(F.col("score") * 1000).alias("bin")).count().collect())
    allowed, threshold = REJECTED_TRUSTED * sum(n for _, n in bins), float("-inf")
    for value, n in bins:
        threshold = value / 1000
        allowed -= n
        if allowed < 0:
            break
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
