"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterstream.llm import decontaminate, language, ngram_join, packing, secrets
from meterstream.llm.jobs import tokenizer_file
from meterstream.llm.tables import corpus_table, stored


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letters, or no clear winner."""
    return language.keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return ngram_join.keep_first_of_class(docs)


def without_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark."""
    return decontaminate.keep_uncontaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def redacted_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", recognised_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_quotes),
    ("secrets", redacted_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
