"""Runnable jobs over a folder of corpus tables.

Each takes a SparkSession and a folder holding ``documents``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet, works on a whole table and
returns its full result. The tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm import alignment, bit_planes, decontaminate, language, metric_tree, mixing, ngram_join, packing, page_text, piece_counts, secrets, token_files
from meterstream.llm.tables import corpus_table
from meterstream.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to ORC files and describe each document as read back."""
    path = run_folder(spark, "token-archive")
    token_files.write_tokens(corpus_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.token_digest(spark, path)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(corpus_table(spark, tables, "pages"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return metric_tree.top_k(corpus_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return ngram_join.near_duplicates(corpus_table(spark, tables, "documents"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.secret_report(corpus_table(spark, tables, "documents"))


def benchmark_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents quote, with up to one edit for every twenty characters."""
    return decontaminate.find_items(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The training sequence and position of every part of every document."""
    return packing.pack_documents(corpus_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def piece_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The number of vocabulary pieces of every document."""
    return piece_counts.count_pieces(corpus_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(corpus_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mixture of the sources by weight takes of every document."""
    return mixing.mix_report(corpus_table(spark, tables, "documents"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster around 40 centroids, and the clusters' inertia."""
    return bit_planes.centroid_clusters(corpus_table(spark, tables, "embeddings"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return alignment.align_report(corpus_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
