"""Document operators against plain versions, on odd rows and on stored tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from custlens.llm import contamination, near_duplicates as near, queries, token_store
from custlens.llm.language_id import identify_languages
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.secret_scan import scan_secrets
from custlens.llm.target_likeness import judge_quality
from custlens.llm.token_store import perfect_hash
from tests.llm import plain

COLUMNS = "doc_id long, text string, source string, score double, `rest` string"


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented texts: null, blank, repeated, near-equal, wide characters and one very long word and text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeéß漢", k=rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", " ".join(base), " ".join(base), " ".join(base).upper()]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 7, 60, 119)]
    shared = "  A line that several documents share.\t"
    texts += [f"{word()}\n{shared}\n{shared.lower()}\n{word()}" for _ in range(4)]
    texts += ["x" * 70_000, " ".join(word() for _ in range(30_000)), "<|endoftext|> a  b\n\n c\0d <|endoftext|>"]
    texts += ["same words here again " * 9, "*** ### | <b> $5 & 7%"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def odd_frame(spark, odd_docs):
    return spark.createDataFrame([(i, t, "s", 0.5, "r") for i, t in odd_docs], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


def test_lines_match_plain_version(odd_frame, odd_docs):
    assert ordered(queries.cleaned_lines(odd_frame).collect()) == ordered(plain.kept_lines(odd_docs))


def test_near_duplicates_match_all_pairs(odd_frame, odd_docs):
    assert ordered(near_duplicates(odd_frame).collect()) == ordered(plain.groups(odd_docs))


@pytest.mark.parametrize("block_shingles", [500_000, 900])
def test_links_between_members_that_no_centre_joins(spark, monkeypatch, block_shingles):
    """Invented variants of one text, mostly just below the limit among each other, some of them with close copies."""
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(5)

    def changed(text, n):
        text = list(text)
        for k in rng.sample(range(len(text)), n):
            text[k] = f"new{rng.random()}"
        return text

    base = [f"w{k}" for k in range(150)]
    variants = [changed(base, rng.randint(2, 5)) for _ in range(100)]
    variants += [changed(v, rng.randint(1, 3)) for v in variants[:60]]
    rng.shuffle(variants)
    docs = [(k, " ".join(v)) for k, v in enumerate(variants)]
    found = ordered(near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert found == ordered(plain.groups(docs))
    assert 1 < sum(r[3] for r in found) < len(docs)


@pytest.mark.parametrize("block_bytes", [1 << 25, 40])
def test_contamination_matches_all_windows(spark, odd_frame, odd_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    long = odd_docs[6][1].split(" ")
    items = [(1, " ".join(long[5:30])), (2, "ONE"), (3, None), (4, "!?"), (10, " ".join(long[5:30])), (5, "b, c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(queries.contaminated_documents(odd_frame, benchmark).collect()) == ordered(plain.contamination(odd_docs, items))


def test_statistics_match_plain_version(spark, odd_frame, odd_docs):
    found = judge_quality(odd_frame, spark.createDataFrame([], "doc_id long")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: plain.statistics(t) for i, t in odd_docs}


def test_ids_match_the_tokenizer(odd_frame, odd_docs, definition):
    tokenizer = Tokenizer.from_str(definition)
    want = []
    for i, text in odd_docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), plain.sha256(",".join(map(str, ids))), plain.sha256(tokenizer.decode(ids, skip_special_tokens=False))))
    assert ordered(queries.round_trip_digest(odd_frame, definition).collect()) == ordered(want)


def test_store_returns_what_was_written(odd_frame, odd_docs, definition, tmp_path):
    tokenizer, start, want = Tokenizer.from_str(definition), 0, []
    for i, text in odd_docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert ordered(queries.stored_tokens(odd_frame, definition, f"{tmp_path}/store").collect()) == want


def test_lookup_opens_only_the_shards_that_can_hold_a_document(spark, definition, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 40)
    rows = [(k, f"text number {k}") for k in range(0, 200, 2)] + [(50, "text number 50 again"), (None, "no id")]
    path = f"{tmp_path}/store"
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), definition, 0, path)
    stored = {(r.doc_id, bytes(r.ids)) for r in token_store.read_tokens(spark, path).collect()}
    opened, files = [], token_store._files
    monkeypatch.setattr(token_store, "_files", lambda spark, paths: opened.extend(paths) or files(spark, paths))
    wanted = lambda *ids: spark.createDataFrame([(i,) for i in ids], "doc_id long")
    found = [(r.doc_id, bytes(r.ids)) for r in token_store.find_tokens(wanted(50, 50, 51, 120, None, 999), path).collect()]
    assert len(found) == 4 and set(found) == {r for r in stored if r[0] in (50, 120, None)}
    assert 0 < len(opened) <= 6 < len(spark.read.parquet(f"{path}/{token_store.SHARD_TABLE}").collect())
    assert token_store.find_tokens(wanted(999), path).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_perfect_hash_uses_every_slot_once(n):
    from custlens.llm.token_store import _bucket, _slot

    keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
    seeds = perfect_hash(keys)
    assert sorted(_slot(keys, seeds[_bucket(keys, len(seeds))], n).tolist()) == list(range(n))


def test_secrets_keep_places_and_ownership(spark):
    # Invented credentials.
    key = "Zk4" * 8
    rows = [(1, f"é😀 password: 'abcd1234' AKIA{'A' * 12}", "x"), (2, "token=secret:abcdefghij", "x"), (3, None, None), (4, f"use {key} now", "x"), (5, f"{key}9 {key}", "y"), (6, f"{key}", "x")]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[1].spans == "assign:3:22,access:24:40"
    assert [found[k].spans for k in (2, 3, 4, 6)] == ["", "", "", ""]
    assert found[5].spans == "owned:0:25" and (found[5].n_live, found[5].n_copied) == (1, 1)


def test_languages_on_unseen_texts(spark, mid_dir):
    found = queries.language_predictions(spark, mid_dir)
    lang = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null and text is not null")
    unseen = found.where("held_out").join(lang, "doc_id").collect()
    assert len(unseen) > 200 and sum(r.lang == r.lang_pred for r in unseen) >= 0.98 * len(unseen)


def test_language_of_odd_texts(spark, odd_frame):
    labelled = spark.createDataFrame([("the thing and then", "en"), ("für die straße", "de"), (None, "en"), ("x", None)], "text string, lang string")
    found = {r.doc_id: r for r in identify_languages(odd_frame, labelled).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(odd_frame, labelled.limit(0)).collect()} == {"und"}


def test_trusted_texts_are_kept(spark, mid_dir):
    found = queries.quality_verdicts(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic = 0")
    rows = found.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg({"*": "count", "kept": "count_if"}).collect()
    share = {r[0]: r[2] / r[1] for r in rows}
    assert share[1] > 0.97 and share[0] < 0.6


@pytest.mark.parametrize("empty", [True, False])
def test_all_operators_take_empty_and_repeated_rows(spark, odd_dir, definition, tmp_path, empty):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.limit(0) if empty else docs
    benchmark = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    results = [
        near_duplicates(docs),
        queries.cleaned_lines(docs),
        queries.contaminated_documents(docs, benchmark),
        queries.round_trip_digest(docs, definition),
        queries.stored_tokens(docs, definition, f"{tmp_path}/store"),
        identify_languages(docs, docs),
        judge_quality(docs, docs.select("doc_id")),
        scan_secrets(docs),
    ]
    assert {r.count() for r in results} == {docs.count()}
