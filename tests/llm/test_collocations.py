"""Collocations against a plain count of every phrase. All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridmart.llm import collocations


def _plain(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(found)


def _rows(n):
    draw = random.Random(n)
    words = ["The", "the", "of", "Éa", "éa", "a-b", "new", "york", "city", "hall", "x y", "水"]
    odd = ["", None, " \t ", "...", "a", "the the the the the " * 40, "New York\tcity  hall " * 200]
    rows = [(draw.choice(["", " "]).join(draw.choices([w + s for w in words for s in "    ,.\n"], k=draw.randrange(80))), draw.choice(["en", "en", "de", None])) for _ in range(n)]
    return rows + [(t, "en") for t in odd] + [("the of", "fr")] * 40


@pytest.mark.parametrize("sampled", [0.5, 0.0])
def test_collocations_equal_a_plain_count(spark, monkeypatch, sampled):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", sampled)
    rows = _rows(300)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = collocations.collocations(docs, min_count=12, top=25)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 12, 25)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    rows = _rows(60)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs, min_count=4, top=50).collect())) == _plain(rows, 4, 50)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    monkeypatch.setattr(collocations, "_STRETCH", re.compile(rb"(?s).{1,20}[^.,;:!?\n\x0b\x0c\r]*"))
    text = b"one two three four five six seven, eight nine ten" * 9
    assert b"".join(collocations._STRETCH.findall(text)) == text
    assert all(s[:1] == b"," for s in collocations._STRETCH.findall(text)[1:])


def test_frequent_hashes_are_those_that_reach_the_count_over_all_tasks(spark):
    rows = _rows(200)
    texts = spark.createDataFrame([(lang or "und", text or "") for text, lang in rows], "lang string, text string").repartition(5)
    every = collocations.Choice(range(1, 5))
    counted = collocations.count_phrases(texts, every).where("n >= 9 AND phrase != ''").select("hash").collect()
    found = [r.hash for r in collocations.frequent_hashes(texts, every, 9).collect()]
    assert sorted(found) == sorted({r.hash & (1 << 44) - 1 for r in counted})


def test_hashes_take_little_more_than_four_bytes_each():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 1 << 20, dtype=np.uint64)
    packed = collocations.packed_hashes(np.concatenate((hashes, np.repeat(hashes[:1], 1000))), 30)
    assert packed.nbytes < 4.2 * len(hashes)
    parts = packed.to_pydict()
    found = np.concatenate([np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(part << 32) for part, h in zip(parts["part"], parts["hashes"])])
    expected = np.concatenate((hashes, np.repeat(hashes[:1], 29))) & np.uint64((1 << 44) - 1)
    assert np.array_equal(np.sort(found), np.sort(expected))
