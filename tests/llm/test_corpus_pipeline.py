"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import corpus_pipeline
from custlens.llm.near_duplicates import near_duplicates
from tests.llm import plain


def test_copies_from_four_fifths_on_go(spark):
    """Invented variants of one text that share 80 to 85 per cent, or just less than 80, of their word runs with it."""
    base = [f"w{k}" for k in range(104)]
    # A changed word replaces five of the 100 runs, the first two words together two.
    changed = lambda *places: " ".join(f"new{k}" if k in places else w for k, w in enumerate(base))
    texts = [" ".join(base), changed(20, 50), " ".join(f"x{w}" for w in base), " ".join(f"x{w}" for w in changed(0, 1, 40, 70).split(" "))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_groups_at_four_fifths_match_all_pairs(spark):
    """Invented variants of one text, with similarities on both sides of the limit."""
    rng = random.Random(11)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(80):
        places = set(rng.sample(range(len(base)), rng.randint(2, 6)))
        texts.append(" ".join(f"new{rng.random()}" if k in places else w for k, w in enumerate(base)))
    docs = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 80).collect()
    assert sorted(map(tuple, found)) == plain.groups(docs, 80) != plain.groups(docs)


def test_documents_stay_when_none_has_a_language(spark):
    rows = [(1, "the thing and then", None), (2, "漢字", None), (3, "12 + 3", None), (4, None, None), (5, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:2]
