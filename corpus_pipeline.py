"""The corpus pipeline: from collected documents to token ids for training.

Each stage takes the documents that the one before it kept, and returns those that it
keeps, with the same columns.  The last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import byte_bpe, contamination, language, near_duplicates, pseudonyms
from matchmart.llm.components import saved
from matchmart.llm.queries import language_model, pseudonym_key, table
from matchmart.llm.texts import prepare, tokenizer_file
from matchmart.session import new_run_dir

#: A document stays if its likeliest language has this chance at least.
LEAST_CERTAINTY = 0.5


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach; texts without a letter go."""
    prepare(spark)
    predicted = language.predict(F.col("text"), language_model(docs))
    certain = (predicted["language"] != language.UNDETERMINED) & (predicted["score"] >= LEAST_CERTAINTY)
    return docs.where(certain)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    prepare(spark)
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = contamination.benchmark_matches(F.col("text"), table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(matches) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the new text."""
    prepare(spark)
    replaced = pseudonyms.with_pseudonyms(docs, pseudonym_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids; the text is what the ids decode to."""
    prepare(spark)
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.with_token_ids(docs, vocabulary)
    return encoded.withColumn("text", byte_bpe.decode(F.col("token_ids"), vocabulary).cast("string"))


STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("personal data", without_personal_data),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each on the stored result of the one before."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), folder)
    return STAGES[-1][1](spark, docs, tables_dir)
