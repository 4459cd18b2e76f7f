"""Text quality by the votes of similar labelled texts.

A text is described by the shapes in it: which kinds of characters follow each
other, whatever the language, and how often a word repeats the one before. The
counts are projected onto the main directions found in labelled texts (latent
semantic analysis). A text's score is the vote of its nearest labelled texts by
cosine, each weighted by its similarity.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = 1 << 11
DIRECTIONS = 32
NEIGHBOURS = 15
# Votes fall off with this power of the cosine.
SHARPNESS = 8
# Labelled texts learned from, at most about this many.
MAX_LABELLED = 4_000
# Bytes of a text whose shapes are counted at a time.
STRETCH = 1 << 20
# Texts compared with all labelled ones at a time.
BLOCK = 256

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = ord("a")
_SHAPE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = ord("A")
_SHAPE[[*b"0123456789"]] = ord("0")


def shape_terms(text: str | None) -> np.ndarray:
    """Counts of a whole text's shape trigrams, hashed into all terms but the
    last, which counts words that repeat the word before."""
    counts = np.zeros(TERMS)
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), dtype=np.uint8)
    shapes = _SHAPE[:0]
    for at in range(0, len(data), STRETCH):
        shapes = np.append(shapes[-2:], _SHAPE[data[at : at + STRETCH]])
        shapes = shapes[np.append(True, shapes[1:] != shapes[:-1])]
        grams = (shapes[:-2] << np.uint32(16)) | (shapes[1:-1] << np.uint32(8)) | shapes[2:]
        counts += np.bincount(((grams * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(TERMS - 1), minlength=TERMS)
    words = (text or "").split()
    counts[-1] = sum(map(operator.eq, words, words[1:]))
    return counts


@dataclass(frozen=True)
class QualityModel:
    """rarity: weights of the terms; directions: terms x directions; vectors
    and labels: the labelled texts."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.rarity) @ self.directions)

    def scores(self, texts: pd.Series) -> np.ndarray:
        """From 0 to 1 for each text, higher where label 1 is likelier. Without
        labels, or where no labelled text is similar, the score is the share of
        label 1, and 0.5 if there are no labels."""
        usual = self.labels.mean() if len(self.labels) else 0.5
        out = np.full(len(texts), usual)
        for at in range(0, len(texts) if len(self.labels) else 0, BLOCK):
            cosines = self.embed(np.stack([shape_terms(t) for t in texts[at : at + BLOCK]])) @ self.vectors.T
            k = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** SHARPNESS
            total = votes.sum(axis=1)
            out[at : at + BLOCK] = np.where(total > 1e-9, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), usual)
        return np.clip(out, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from labelled texts, at most max_labelled of them, the first by a
    hash of the text. Rows without a label are left out."""

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([shape_terms(t).astype("<f4").tobytes() for t in texts], dtype=object)

    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    chosen = rows.orderBy(F.xxhash64("text"), "label").limit(max_labelled)
    found = chosen.select("label", terms("text").alias("terms")).collect()
    if not found:
        return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    counts, labels = np.stack([np.frombuffer(r["terms"], dtype="<f4") for r in found]), np.array([r["label"] for r in found], dtype=float)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    weighted = _unit(np.log1p(counts) * rarity)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(rarity, vectors[:, -DIRECTIONS:], np.zeros((0, DIRECTIONS)), labels)
    return QualityModel(rarity, model.directions, model.embed(counts), labels)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A third, those whose id has a CRC-32 of
    remainder 1 by 3, is held out of learning."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where(~held_out)
    # Only as many labelled documents as are learned from need their text.
    labels = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    model = fit_quality_model(docs.join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
