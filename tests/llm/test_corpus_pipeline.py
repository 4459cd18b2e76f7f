"""The stages of the corpus pipeline on one small corpus. All texts are made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from gridmart.llm import tokens

WORDS = {"en": "the of and house water with river through morning think".split(), "de": "der und nicht haus wasser zwischen morgen straße über ich".split()}


def test_all_stages_take_effect(spark, tmp_path, monkeypatch):
    draw = random.Random(7)
    text = lambda lang, n=60: " ".join(w + draw.choice("abcdefgh") for w in draw.choices(WORDS[lang], k=n))
    item = text("en", 40)
    rows = [(i, text(lang), lang, source) for i, (lang, source) in enumerate([("en", "web"), ("de", "books")] * 60)]
    leaks = [(200, f"{text('en')} {item} {text('en')}", "en", "web")]
    copies = [(300 + i, rows[0][1], "en", "books") for i in range(5)]
    odd = [(400, None, "en", "web"), (401, "", None, None), (402, "12 -- 34", "en", None), (403, text("en"), None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in [*rows, *leaks, *copies, *odd]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {}
    stored = corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {name: [r["doc_id"] for r in df.collect()] for name, df in kept.items()}
    assert all(df.columns == docs.columns for name, df in kept.items() if name != "token-files")
    assert not {400, 401, 402} & set(ids["language"]) and {0, 200, 300, 403} <= set(ids["language"])
    assert len({0, 300, 301, 302, 303, 304} & set(ids["near-duplicates"])) == 1 and 200 in ids["near-duplicates"]
    assert set(ids["near-duplicates"]) - set(ids["benchmark-leaks"]) == {200}
    assert sorted(r["doc_id"] for r in found) == sorted(ids["source-mix"]) and set(ids["source-mix"]) <= set(ids["benchmark-leaks"])

    # Token files have the documents in the order of the mix.
    ordered = [r["doc_id"] for r in sorted(found, key=lambda r: r["start"])]
    assert ordered == ids["source-mix"] and ordered != sorted(ordered)
    assert [r["start"] for r in sorted(found, key=lambda r: r["start"])][0] == 0


def test_token_files_may_keep_the_order_of_rows(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a b"), (1, None), (5, "a b"), (3, "c")], "doc_id long, text string").coalesce(1)
    found = tokens.store_tokens(docs, keep_order=True).orderBy("start").collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in found] == [(5, 3), (1, 1), (5, 3), (3, 2)]
