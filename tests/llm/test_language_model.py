"""Word statistics against a plain version, and the neural model on a made-up language."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from custlens.llm import language_model
from custlens.llm.language_model import CLASSES, class_log_probabilities, initial_weights, log_normalisers, score_texts

SCHEMA = "doc_id long, text string, row string, word string"


def plain_tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def test_word_frequencies_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)  # most words go through the join
    rng = random.Random(4)
    parts = ["a", "A", "É", "é", "ab c", " ", "x" * 50, " ", "\t", "\x0b", "\n", "\0"]
    texts = ["".join(rng.choice(parts + [" "] * 6) for _ in range(rng.choice([0, 1, 5, 80]))) for _ in range(300)] + [None, "", "zebra " * 5000, "unseen " * 300]
    rows = [(k, text, "", "") for k, text in enumerate(texts)] + [(3, texts[3], "", ""), (None, "a b", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    training = docs.where("doc_id % 3 > 0 and text not like 'unseen%'")
    found = score_texts(docs, training).collect()

    counts = Counter(t for doc_id, text, *_ in rows if doc_id is not None and doc_id % 3 and not (text or "").startswith("unseen") for t in plain_tokens(text))
    n, v = counts.total(), len(counts)

    def expected(doc_id, text):
        own = plain_tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        return str(doc_id), len(own), sum(counts[t] > 0 for t in own), n, round(base, 6)

    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(expected(*row[:2]) for row in rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_class_probabilities_sum_to_one():
    weights = initial_weights(np.arange(CLASSES))
    weights = (*(10 * w for w in weights[:3]), weights[3])
    every = np.arange(CLASSES)
    for one, two in ((0, 5), (CLASSES, CLASSES), (7, CLASSES)):
        chances = class_log_probabilities(weights, log_normalisers(weights), np.full(CLASSES, one), np.full(CLASSES, two), every)
        assert math.isclose(np.exp(chances.astype(float)).sum(), 1, rel_tol=1e-4)


def test_word_order_is_learned(spark):
    # A made-up language in which each word is followed by one of two others.
    rng = random.Random(2)

    def text() -> str:
        at, out = rng.randrange(60), []
        for _ in range(200):
            at = (at * 7 + rng.choice([1, 2])) % 60
            out.append(f"w{at}")
        return " ".join(out)

    docs = spark.createDataFrame([(k, text(), "", "") for k in range(1200)], SCHEMA).repartition(2)
    unseen = docs.where("doc_id < 100")
    total = score_texts(unseen, docs.where("doc_id >= 100")).agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    # Word frequencies give about 1.78 a token; the language itself needs 0.3.
    assert total["sum(score)"] / total["sum(n_tokens)"] > -1.0 > -1.7 > total["sum(base_score)"] / total["sum(n_tokens)"]


def test_no_training_text_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    (row,) = score_texts(docs, docs.where("false")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and math.isfinite(row.score)
    assert score_texts(docs.where("false"), docs).isEmpty()


def test_tokens_before_stay_within_their_text():
    found, sizes = language_model.tokens(pa.array(["a b", None, "c"]))
    one, two = language_model._before(np.arange(len(found)), sizes)
    start = CLASSES
    assert sizes.tolist() == [3, 1, 2]
    assert one.tolist() == [start, 0, 1, start, start, 4]
    assert two.tolist() == [start, start, 0, start, start, start]
