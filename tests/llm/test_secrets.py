"""Secret scans against plain Python. All texts, passwords and keys are made up here."""

from __future__ import annotations

import base64
import math
import random
import re

from pyspark.sql import functions as F

from gridmart.llm import secrets


def _upper(z):
    return 1 / (1 + math.exp(min(700, 0.07056 * z**3 + 1.5976 * z)))


def _chi(x, k):
    spread = 2 / (9 * k)
    return _upper(((x / k) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def _p_value(token):
    """The battery of tests, symbol by symbol."""
    encoding = next(e for e in secrets.ENCODINGS if re.search(e.pattern, token))
    alphabet, n = encoding.alphabet, len(token)
    symbols = _chi(sum(token.count(c) ** 2 for c in alphabet) * len(alphabet) / n - n, len(alphabet) - 1)
    classes = 0
    for members in encoding.classes:
        expected = n * len(members) / len(alphabet)
        classes += (sum(c in members for c in token) - expected) ** 2 / expected
    values = [alphabet.find(c) - (len(alphabet) - 1) / 2 for c in token]
    products = [a * b for a, b in zip(values, values[1:])]
    runs = 2 * _upper(abs(sum(p < 0 for p in products) - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    serial = 2 * _upper(abs(sum(products)) / ((len(alphabet) ** 2 - 1) / 12 * math.sqrt(n - 1)))
    return min(1, 4 * min(symbols, _chi(classes, len(encoding.classes) - 1), runs, serial))


def _plain(text):
    """(pattern spans, random spans) of a text."""
    base = []
    for kind, pattern, group, least in (("assign", secrets.ASSIGNMENT, 2, 12), ("access", secrets.ACCESS_KEY, 0, 18), ("hex", secrets.HEX_RUN, 0, 1)):
        base += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    base.sort(key=lambda s: (s[0], secrets.KINDS.index(s[1])))
    tokens = [m for m in re.finditer(secrets.TOKEN, text) if not any(s[0] < m.end() and m.start() < s[2] for s in base)]
    weights = [1 / len(m[0]) for m in tokens]
    mean = sum(weights) / max(len(weights), 1)
    ranked = sorted((_p_value(m[0]) * mean / w, m.start(), m.end()) for m, w in zip(tokens, weights))
    last = max((i + 1 for i, (p, *_) in enumerate(ranked) if p <= secrets.FALSE_DISMISSALS * (i + 1) / len(ranked)), default=0)
    return base, sorted((start, "random", end) for _, start, end in ranked[last:])


def _text(draw, n):
    parts = []
    for _ in range(n):
        token = draw.choice([
            lambda: base64.b64encode(draw.randbytes(draw.randrange(15, 60))).decode(), lambda: draw.randbytes(12).hex(), lambda: "the-quick-brown-fox-" * 2,
            lambda: "".join(draw.choices("etaoin", k=25)), lambda: "AKIA" + "".join(draw.choices("ABCDEF234567", k=16)), lambda: "Straße 🙂", lambda: "a" * 30,
        ])()
        parts.append(draw.choice(["", "", "Password = '", "api-key: "]) + token)
    return draw.choice([" ", "\n", ", "]).join(parts)


def test_spans_equal_those_of_plain_python(spark):
    draw = random.Random(3)
    texts = [_text(draw, n) for n in [*range(20), *[3] * 60, 150]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, "", None])], "doc_id long, text string, secrets int")
    spans = lambda c: F.transform(c, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    found = secrets.find_secrets(docs).select("doc_id", spans("secrets").alias("a"), spans("random_tokens").alias("b")).collect()
    for r in found:
        text = texts[r["doc_id"]] if r["doc_id"] < len(texts) else ""
        assert ([tuple(s) for s in r["a"]], [tuple(s) for s in r["b"]]) == _plain(text), text


def test_p_values_equal_those_of_plain_python(spark):
    draw = random.Random(4)
    tokens = [t for t in re.findall(secrets.TOKEN, _text(draw, 200))]
    rows = spark.createDataFrame([(t,) for t in tokens], "t string")
    for encoding in secrets.ENCODINGS:
        mine = rows.where(F.col("t").rlike(encoding.pattern))
        for r in mine.select("t", secrets._randomness(F.col("t"), encoding).alias("p")).collect():
            if next(e for e in secrets.ENCODINGS if re.search(e.pattern, r["t"])) is encoding:
                assert math.isclose(r["p"], _p_value(r["t"]), rel_tol=1e-6, abs_tol=1e-12), r["t"]


def test_a_document_of_many_long_tokens_is_scanned_whole(spark):
    draw = random.Random(5)
    text = " ".join(base64.b64encode(draw.randbytes(24)).decode() for _ in range(3000))
    found = secrets.find_secrets(spark.createDataFrame([(text,)], "text string")).select(F.size("random_tokens")).collect()
    assert found[0][0] > 2800
