"""Queries over the corpus tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (
    byte_bpe,
    contamination,
    fill_in_middle,
    html_text,
    language,
    line_dedup,
    line_quality,
    near_duplicates,
    pseudonyms,
    token_alignment,
    token_counts,
    toxicity,
    training_order,
)
from matchmart.llm.linear import fold
from matchmart.llm.texts import prepare, tokenizer_file
from matchmart.session import new_run_dir

#: Longest text, in tokens, that a training sequence takes.
TOKEN_LIMIT = 4096
#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.3
#: Another key gives another training order.
ORDER_KEY = 1


def pseudonym_key() -> bytes:
    """The secret in ``PSEUDONYM_KEY``; without one, a public key that protects nobody."""
    return os.environ.get("PSEUDONYM_KEY", "set PSEUDONYM_KEY to a secret").encode()[:64]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and how much of it fits a training sequence."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.fitting_chars(F.col("prefix_steps"), TOKEN_LIMIT).alias("fitting_chars"),
    )


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.with_token_ids(docs, vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model that never saw the language labels of the held-out fifth of the documents."""
    return language.train(docs.where(fold(F.col("doc_id"), 5) != 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    predicted = language.predict(F.col("text"), language_model(docs))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), predicted.alias("predicted")
    ).select("doc_id", "held_out", F.col("predicted.language").alias("lang_pred"), "predicted.score")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many were put in."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    replaced = pseudonyms.pseudonymised(F.col("text"), pseudonym_key())
    return docs.select("doc_id", replaced.alias("replaced")).select("doc_id", "replaced.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, share of content lines and verdict for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labeller = line_quality.train(docs, table(spark, tables_dir, "labels"))
    assessed = line_quality.assessed(F.col("text"), labeller)
    return docs.select("doc_id", assessed.alias("assessed")).select("doc_id", "assessed.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    pages = table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order; where each sequence went."""
    docs = table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "training-order")
    return training_order.write_shards(docs, tokenizer_file("byte_bpe_50k.tiktoken"), folder, ORDER_KEY)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least id among its near copies."""
    found = near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    benchmark = table(spark, tables_dir, "benchmark")
    found = contamination.benchmark_matches(F.col("text"), benchmark)
    leaks = docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")
    return leaks.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the new text and the one rebuilt from it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    moved = docs.select("doc_id", fill_in_middle.middle_last(F.col("text"), F.col("doc_id")).alias("moved"))
    restored = fill_in_middle.original(F.col("moved.text"), F.col("moved.form"))
    return moved.select(
        "doc_id",
        "moved.n",
        "moved.form",
        "moved.prefix_chars",
        "moved.middle_chars",
        F.sha2("moved.text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to earlier documents, with a digest of the text that stays."""
    kept = line_dedup.without_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = docs.select("doc_id", token_alignment.alignment(F.col("text"), *files).alias("found"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_corpus_counts(
        aligned.select("doc_id", "found.*").withColumn("groups_sha256", digest).drop("groups")
    )
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
