"""From raw documents to token ids, in stages that each keep what is fit for training.

Every stage takes (spark, documents, folder of tables) and returns the
documents that stay, with the same columns; the last one returns their tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import bpe
from custlens.llm.documents import bound_batches, unpacked
from custlens.llm.language_id import UNDETERMINED, labelled_texts, language_of
from custlens.llm.line_dedup import drop_repeated_lines
from custlens.llm.near_duplicates import near_duplicates
from custlens.llm.queries import contaminated_documents, table, tokenizer_definition
from custlens.settings import checkpoint_dir

#: Documents that share so many per cent of their word runs are copies to train on once.
COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents without a ``lang``, learned from those with one; texts without letters go.

    When no text has a ``lang`` there is nothing to learn from.  Then all
    documents that have letters stay, and their language stays null.
    """
    bound_batches(spark)
    if labelled_texts(docs).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = docs.withColumn("lang", F.struct("lang", language_of(F.col("text"), docs).alias("found")))
    named = named.where(F.col("lang.found.lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang.lang", "lang.found.lang_pred"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; a document left without any text goes."""
    bound_batches(spark)
    cleaned = drop_repeated_lines(docs).where("text != ''")
    return unpacked(cleaned.withColumn("rest", F.col("rest").withField("n_chars", F.length("text").cast("long"))), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal ones.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    bound_batches(spark)
    copies = near_duplicates(docs, COPY_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; rows without a doc_id stay."""
    bound_batches(spark)
    found = contaminated_documents(docs, table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents; ``exact`` tells whether the ids decode to the text again."""
    bound_batches(spark)
    encoded = bpe.encode(docs, tokenizer_definition())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_texts),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs = table(spark, folder, "documents")
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
