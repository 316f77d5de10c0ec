"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed one- to three-character n-grams, scaled
to unit length. Document frequencies cover every training document; the
weights are fitted on a bounded, hash-chosen sample of each language with
follow-the-regularised-leader updates under an elastic-net penalty, which
leaves most weights exactly zero. A temperature fitted on sampled documents
that the fit did not see calibrates the probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterstream.llm.tables import small_batches

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``per_language`` bounds the fitted sample; nothing else is sampled."""

    buckets: int = 1 << 16
    per_language: int = 400
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to itself for letters, to a space for the rest."""
    size = sys.maxunicode + 1
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(size)), np.uint32, size)


def ngram_counts(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets of a text's letter n-grams (1 to 3 characters), and their counts.

    Both are empty when the text has no letter.
    """
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    code = _letters()[code]
    code = code[(code != 32) | np.append(True, code[:-1] != 32)]  # one space between words
    if len(code) <= 2 and not (code != 32).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = code * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
    grams = np.concatenate([one[code != 32], two, three])
    grams ^= grams >> np.uint32(15)
    index = (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(33 - buckets.bit_length())
    if len(index) < buckets // 8:
        return np.unique(index.astype(np.int64), return_counts=True)
    counts = np.bincount(index, minlength=buckets)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = counts * idf[found]
    return x / max(np.sqrt(x @ x), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str, buckets: int) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, over all ``docs``, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen[ngram_counts(value, buckets)[0]] += 1
                n += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], n))], ["bucket", "docs"])

    per_task = docs.select(text).mapInArrow(count, "bucket long, docs long")
    table = per_task.groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()  # at most one row per bucket
    total = int(table.loc[table["bucket"] == -1, "docs"].sum())
    table = table[table["bucket"] >= 0]
    found = np.zeros(buckets)
    found[table["bucket"].to_numpy(np.int64)] = table["docs"].to_numpy(np.float64)
    return found, total


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int, settings: LanguageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Weights (buckets x classes) and bias, by per-coordinate follow-the-regularised-leader steps."""
    z = np.zeros((settings.buckets + 1, classes))
    n = np.zeros_like(z)

    def leader(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], settings.buckets), np.append(rows[i][1], 1.0)
            w = leader(at)
            error = _softmax(x @ w)
            error[target[i]] -= 1
            g = np.outer(x, error)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += g * g
    w = leader(slice(None))
    return w[:-1].astype(np.float32), w[-1]


def fit_temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the logits that makes the true languages likeliest.

    Each true language counts as (n + 1) / (n + 2) certain, so that a sample
    without any mistake does not lead to endless confidence.
    """
    grid = np.geomspace(0.05, 20, 121)
    if not len(target) or logits.shape[1] < 2:
        return 1.0
    doubt = 1 / (len(target) + 2)
    wanted = np.full(logits.shape, doubt / (logits.shape[1] - 1))
    wanted[np.arange(len(target)), target] = 1 - doubt
    loss = [-(wanted * np.log(np.maximum(_softmax(logits / t), 1e-300))).sum(axis=1).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, text: str, language: str, key: str, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a text and a language.

    Per language at most ``per_language`` rows with the smallest hash of
    ``key`` are fitted; a quarter of them calibrate instead. Of rows that share
    a key and a language one is fitted, that with the first text. Without any
    labelled row the model knows no language and predicts ``und``.
    """
    small_batches(docs.sparkSession)
    usable = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    seen, total = document_frequencies(usable, "text", settings.buckets)
    idf = np.log((1 + total) / (1 + seen)) + 1
    order = F.xxhash64(F.lit("language sample"), F.col("key"))
    keys = usable.select("key", "language", order.alias("order"))
    for part in (F.pmod("order", F.lit(64)), F.lit(0)):  # a part of each language first, then what is left of them
        rank = F.row_number().over(Window.partitionBy("language", part).orderBy("order", "key"))
        keys = keys.withColumn("rank", rank).where(F.col("rank") <= settings.per_language)
    keys = F.broadcast(keys.groupBy("key", "language").agg(F.min("rank").alias("rank")))  # per_language rows for each language

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [ngram_counts(t, settings.buckets) for t in batch.column("text").to_pylist()]
            found, counts = ([p[i].astype(np.int32) for p in pairs] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("language"), batch.column("rank"), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["language", "rank", "found", "counts"],
            )

    sample = usable.join(keys, ["key", "language"]).groupBy("language", "rank").agg(F.min("text").alias("text"))
    table = sample.mapInArrow(featurise, "language string, rank int, found array<int>, counts array<int>").toArrow()
    table = table.sort_by([("rank", "ascending"), ("language", "ascending")])
    names = table.column("language").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], idf, np.zeros((settings.buckets, 0), np.float32), np.zeros(0), 1.0)
    rows = []
    for found, counts in zip(table.column("found"), table.column("counts")):
        found, counts = found.values.to_numpy(), counts.values.to_numpy()
        rows.append((found, _weighted(found, counts, idf)))
    target = np.array([languages.index(x) for x in names])
    held = (table.column("rank").to_numpy() % 4 == 0) & (len(rows) >= 8)
    weights, bias = fit_ftrl([r for r, h in zip(rows, held) if not h], target[~held], len(languages), settings)
    logits = np.array([x @ weights[at] + bias for (at, x), h in zip(rows, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, bias, fit_temperature(logits, target[held]))


def predict(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated probability) to every row.

    A null text, a text without any letter, or a model that knows no language
    gives ``und`` with score 0. Of equal scores the first language by name wins.
    """
    buckets = len(model.idf)
    columns = [f.name for f in docs.schema if f.name not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x languages numbers

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch.column(text).to_pylist():
                found, counts = ngram_counts(value or "", buckets)
                if len(found) and m.languages:
                    p = _softmax((_weighted(found, counts, m.idf) @ m.weights[found] + m.bias) / m.temperature)
                    best = int(np.argmax(p))
                    names.append(m.languages[best])
                    scores.append(float(p[best]))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"])

    schema = docs.select(*columns).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*columns).mapInArrow(label, schema)


def held_out(key: Column) -> Column:
    """A quarter of all rows, by the CRC-32 of their key as text, never learnt from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> DataFrame:
    """Every document's predicted language: doc_id, held_out, lang_pred, score.

    Learns from the texts and languages of the documents that are not held out.
    """
    learnt = docs.where(~held_out(F.col("doc_id")))
    model = train(learnt, "text", "lang", "doc_id", settings)
    rows = predict(docs.select("doc_id", "text"), "text", model)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least: float = 0.3, settings: LanguageSettings = LanguageSettings()) -> DataFrame:
    """The documents whose language is recognised with a score of at least ``least``, columns unchanged."""
    model = train(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id", settings)
    marked = predict(docs.select(F.struct("*").alias("row"), "text"), "text", model)
    return marked.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")
