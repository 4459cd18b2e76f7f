"""Language identification with error-correcting output codes.

Every language has a binary codeword. For each bit of the code a binary
classifier over letter trigrams tells the languages whose bit is 1 from the
others. A text's language is the one whose codeword has the smallest loss
against the bit margins, each weighed by how well that classifier knows that
language, so a few wrong bits don't change the answer.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.storage import stored
from gridmart.sources.sizing import broadcast_if_bounded

UNKNOWN = "und"
BUCKETS = 1 << 13
# Texts learned from per language, at most about this many.
MAX_TEXTS_PER_LANGUAGE = 5_000
# Below this lead over the next codeword a text counts as ambiguous.
AMBIGUOUS_LEAD = 0.1
# Up to this many languages every split into two groups gets a bit.
EXHAUSTIVE_LANGUAGES = 5

PREDICTION = "lang_pred string, score double, ambiguous boolean"

_CLASS = np.full(256, 32, dtype=np.uint32)
for _c in b"abcdefghijklmnopqrstuvwxyz":
    _CLASS[_c] = _c
_CLASS[128:] = np.arange(128, 256)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the letter trigrams of a whole text, hashed into BUCKETS.

    Other characters than letters count as a space. A text is counted a slice
    at a time, so memory doesn't grow with its length.
    """
    counts = np.zeros(BUCKETS)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(data) - 2, 1 << 20):
        c = _CLASS[data[at : at + (1 << 20) + 2]]
        grams = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
        grams = grams[grams & np.uint32(0xFFFF00) != 0x202000]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 bits for each of n classes.

    Few classes get the exhaustive code, one bit for every way to split them.
    More get random balanced bits, 10 for each doubling of the classes.
    """
    if n <= EXHAUSTIVE_LANGUAGES:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits or [[1] * n], dtype=float).T
    draw = np.random.default_rng(n)
    half = np.where(np.arange(n) % 2, 1.0, -1.0)
    return np.stack([draw.permutation(half) for _ in range(10 * int(np.ceil(np.log2(n))))], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """languages: their names; code: languages x bits of +1 and -1; weights:
    BUCKETS x bits log odds; trust: languages x bits, how often the classifier
    of a bit is right on texts of the language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, counts: np.ndarray) -> np.ndarray:
        """Of each bit: its classifier's log odds for a typical word, within -4 to 4."""
        return np.clip(8 * (counts @ self.weights) / max(counts.sum(), 1), -4, 4)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether another is about as near."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        loss = (self.trust * np.log1p(np.exp(-self.code * self.margins(trigram_counts(text))))).sum(axis=1)
        share = np.exp(len(self.languages) * (loss.min() - loss))
        share /= share.sum()
        best = int(np.argmin(loss))
        lead = share[best] - max(np.delete(share, best), default=0.0)
        return self.languages[best], float(share[best]), bool(lead < AMBIGUOUS_LEAD)


def _sums_by_language(rows: DataFrame, width: int, vector) -> dict[str, np.ndarray]:
    """Per language the sum of vector(text), added up by Spark; the result is
    bounded by languages x width."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + vector(lang, text)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "at": at.astype(np.int32), "n": total[at]})

    found: dict[str, np.ndarray] = {}
    parts = rows.mapInArrow(add, "lang string, at int, n double")
    for lang, at, n in parts.groupBy("lang", "at").agg(F.sum("n")).collect():
        found.setdefault(lang, np.zeros(width))[at] = n
    return found


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_texts: int = MAX_TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from rows with a text and a language.

    About max_texts texts of each language are used, chosen by a hash of their
    id, or all where there are fewer. Three quarters fit the bit classifiers
    and the rest measure how far to trust each. Without any usable row the
    model answers ``und`` to everything.
    """
    usable = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)).alias("draw"),
        F.col(text_col).alias("text"),
    ).where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count()
    share = sizes.select("lang", F.least(F.lit(1.0), max_texts / F.col("count")).alias("share"))
    chosen = stored(usable.join(broadcast_if_bounded(share), "lang").where(F.col("draw") < F.col("share") * 1_000_003), "language-texts")
    fit = F.pmod(F.xxhash64("draw"), F.lit(4)) != 0

    counts = _sums_by_language(
        chosen.where(fit).select("lang", "text"), BUCKETS, lambda _, text: trigram_counts(text)
    )
    names = sorted(k for k, v in counts.items() if v.sum())
    if not names:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    code = codewords(len(names))
    shares = np.stack([counts[k] / counts[k].sum() for k in names])
    positive = np.maximum(code, 0) / np.maximum((code > 0).sum(axis=0), 1)
    negative = np.maximum(-code, 0) / np.maximum((code < 0).sum(axis=0), 1)
    floor = 1e-6
    weights = (np.log(shares.T @ positive + floor) - np.log(shares.T @ negative + floor)) * (code < 0).any(axis=0)
    model = LanguageModel(names, code, weights, np.ones(code.shape))
    row = {k: i for i, k in enumerate(names)}
    width = code.shape[1] + 1

    def right(lang: str, text: str) -> np.ndarray:
        hit = model.margins(trigram_counts(text)) * code[row[lang]] > 0 if lang in row else np.zeros(width - 1)
        return np.append(hit, 1.0)

    held = _sums_by_language(chosen.where(~fit).select("lang", "text"), width, right)
    trust = np.stack([(held.get(k, np.zeros(width))[:-1] + 1) / (held.get(k, np.zeros(width))[-1] + 1) for k in names])
    return LanguageModel(names, code, weights, trust / trust.mean(axis=1, keepdims=True))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred, score and ambiguous for a text column.

    A text that is null or has no letter gets ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.predict(t) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.

    A quarter of the documents, those whose id has a CRC-32 of remainder 2 by
    4, is held out of learning, so accuracy can be measured on it.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = predict_language(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, learned from the documents
    themselves. Texts that are null, hold no letter or fit two languages about
    equally go. Where no document has a language, there is nothing to tell
    languages by, and all documents stay."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = predict_language(spark, model, F.col("text"))
    return docs.where((found["lang_pred"] != UNKNOWN) & ~found["ambiguous"])
