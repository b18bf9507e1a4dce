"""The training-data operators applied to stored tables.

Each function takes the session and the folder of Parquet tables and returns
one row per document, page or call.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import bpe, token_store
from custlens.llm.contamination import benchmark_passages
from custlens.llm.language_id import identify_languages
from custlens.llm.language_model import score_texts
from custlens.llm.line_dedup import drop_repeated_lines
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.secret_scan import scan_secrets
from custlens.llm.target_likeness import judge_quality
from custlens.llm.whitening import whiten
from custlens.settings import checkpoint_dir

#: A document is contaminated when benchmark passages cover at least one word in so many.
CONTAMINATED_SHARE = 20


#: One document in four, by a checksum of its id, is kept from training.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"
#: One document in seven, likewise, for the language model.
UNREAD = "coalesce(crc32(cast(doc_id as string)) % 7 = 2, false)"
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_definition(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer's JSON from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-equal documents and whether it stands for the group."""
    return near_duplicates(table(spark, folder, "documents"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Digest of the benchmark passages in each document, with a verdict."""
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.first)")
    found = benchmark_passages(docs, benchmark).withColumn("n_hit", hit)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text that they decode to."""
    return round_trip_digest(table(spark, folder, "documents"), tokenizer_definition())


def round_trip_digest(docs: DataFrame, definition: str) -> DataFrame:
    return bpe.encode(docs, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store in the shared folder and list what its files hold."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    return stored_tokens(table(spark, folder, "documents"), tokenizer_definition(), path)


def stored_tokens(docs: DataFrame, definition: str, path: str) -> DataFrame:
    token_store.write_tokens(docs, definition, 0, path)
    rows = token_store.read_tokens(docs.sparkSession, path)
    rows = rows.withColumn("n_tokens", (F.length("ids") / 4).cast("long")).withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return token_store.with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after removing those that repeat across documents, with a digest of what stays."""
    return cleaned_lines(table(spark, folder, "documents"))


def cleaned_lines(docs: DataFrame) -> DataFrame:
    cleaned = drop_repeated_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = table(spark, folder, "documents")
    predicted = identify_languages(docs, docs.where(f"doc_id is not null and not {HELD_OUT}"))
    return predicted.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document; texts labelled good and harmless are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return judge_quality(table(spark, folder, "documents"), trusted)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with those that only one source uses."""
    found = scan_secrets(table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_copied", "repositories")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's leading principal components, with unit variance."""
    return whiten(table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, under word frequencies and a neural model learned from six in seven of them."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, docs.where(f"not {UNREAD}"))
    return scored.select("doc_id", F.expr(UNREAD).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
