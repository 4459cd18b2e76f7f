"""Token counts from the cache. All texts are made up here."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridmart.llm import token_counts
from gridmart.sources.warehouse import Warehouse

TEXTS = [None, "", "a house", "a house", "A  house\n\n", "<|endoftext|> <s>", "être 水 🙂 \x00", "word " * 30_000, "x" * 5_000]


def _plain(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return [len(SentencePieceProcessor(model_file=path).encode(t)) for t in texts]
    return [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_tokenizer(spark, tmp_path, name):
    rows = [(i, t, "kept", -1) for i, t in enumerate(TEXTS)] + [(None, "no id", "kept", -1), (None, "no id either", "kept", -1)]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, digest string, n_tokens int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = token_counts.with_token_counts(docs, path, str(tmp_path / "cache"))
    assert set(found.columns) == set(docs.columns) and found.where("digest = 'kept'").count() == len(rows) + 4
    want = dict(zip([t or "" for _, t, _, _ in rows], _plain(name, [t or "" for _, t, _, _ in rows])))
    assert all(r["n_tokens"] == want[r["text"] or ""] for r in found.collect())


def test_only_new_contents_are_encoded(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = []
    encode = token_counts.encode_counts
    monkeypatch.setattr(token_counts, "encode_counts", lambda texts, *a: encoded.append(sorted(r["text"] for r in texts.collect())) or encode(texts, *a))
    for texts in (["b", "a", "a", None], ["a", "c", "", "c"], []):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert token_counts.with_token_counts(docs, path, str(tmp_path)).count() == len(texts)
    assert encoded == [["", "a", "b"], ["c"], []]
    with open(path, "rb") as f:
        stored = token_counts.tokenizer_digest(path, f.read())
    assert Warehouse(spark, str(tmp_path)).read(stored).count() == 4


def test_a_cache_that_holds_a_content_twice_adds_no_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for cache in ("one", "two"):
        token_counts.with_token_counts(docs, path, str(tmp_path / cache))
    with open(path, "rb") as f:
        stored = token_counts.tokenizer_digest(path, f.read())
    both = Warehouse(spark, str(tmp_path / "one"))
    both.append(Warehouse(spark, str(tmp_path / "two")).read(stored), stored)
    assert token_counts.with_token_counts(docs, path, str(tmp_path / "one")).collect()[0]["n_tokens"] == 3
