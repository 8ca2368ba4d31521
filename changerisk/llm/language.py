"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its hashed byte trigrams, scaled to length 1. Every
language has a few centroids, found by clustering a sample of its documents, and a text
gets the language of the centroid with the greatest cosine. A text further from that
centroid than nearly all of the documents it was made from is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changerisk.llm.training import balanced_sample, fold
from changerisk.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 3
# Documents per language that the centroids are learned from.
SAMPLE = 400
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK = 1 << 20


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each of the ``DIMENSIONS`` trigram hashes occurs in the lower-cased text."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for i in range(0, max(len(data) - 2, 0), _BLOCK):
        b = data[i:i + _BLOCK + 2].astype(np.uint32)
        grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row each, of length 1
    radius: np.ndarray  # least cosine at which a text is accepted
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def spherical_clusters(vectors: np.ndarray, k: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of unit vectors, and each vector's cosine to its centroid.

    Starts from the vector nearest the mean, then each time from the one least like those
    chosen, so the result depends on nothing but the vectors.
    """
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = _unit(np.stack([
            vectors[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids, (vectors @ centroids.T).max(axis=1)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each trigram hash occurs, over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen += trigram_counts(text) > 0
        yield pd.DataFrame({"gram": np.arange(DIMENSIONS), "n": seen})

    totals = docs.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequency = np.zeros(DIMENSIONS)
    for gram, n in totals.collect():  # one row per dimension
        frequency[gram] = n
    return frequency


def fit_languages(docs: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows given; rows without either are skipped.

    Document frequencies cover every row, the centroids about ``sample`` per language.
    """
    known = docs.where("lang is not null and text is not null").select(key, "lang", "text")
    frequency = document_frequencies(known)
    idf = np.log((1 + frequency.max()) / (1 + frequency)) + 0.1
    counts = pandas_udf(lambda texts: pd.Series([trigram_counts(t) for t in texts]), "array<int>")
    rows = balanced_sample(known, "lang", key, sample).select("lang", counts("text").alias("counts")).collect()
    model = LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(0), idf)
    languages, centroids, radius = [], [], []
    for language in sorted({r["lang"] for r in rows}):
        vectors = model.vectors(np.array([r["counts"] for r in rows if r["lang"] == language], float))
        found, cosine = spherical_clusters(vectors, CENTROIDS)
        languages += [language] * len(found)
        centroids.append(found)
        radius += [float(np.quantile(cosine, 0.005))] * len(found)
    return LanguageModel(languages, np.concatenate(centroids) if centroids else model.centroids, np.array(radius), idf)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine) and ``rejected`` to every row.

    A null text, one without a letter, or an empty model gives ``und`` with score 0. A
    rejected text keeps its nearest language. Existing columns of these names are replaced.
    """

    @pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if not len(model.languages) or text is None or not _LETTER.search(text):
                out.append((UNKNOWN, 0.0, True))
                continue
            cosine = model.centroids @ model.vectors(trigram_counts(text))
            best = int(np.argmax(cosine))
            out.append((model.languages[best], float(np.clip(cosine[best], 0, 1)), bool(cosine[best] < model.radius[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*keep, nearest("text").alias("_found")).select(*keep, "_found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
