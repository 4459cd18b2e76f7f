"""Long texts are read in stretches, which must not show. All texts are made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridmart.llm import language, quality, wordhash


@pytest.mark.parametrize("stretch", [1, 2, 7, 64])
def test_shapes_are_counted_across_stretches(monkeypatch, stretch):
    draw = random.Random(stretch)
    texts = ["".join(draw.choices("aaabB1. \n-é", k=n)) for n in (0, 1, 2, 50, 300)]
    whole = [quality.shape_terms(t) for t in texts]
    monkeypatch.setattr(quality, "STRETCH", stretch)
    assert all(np.array_equal(a, quality.shape_terms(t)) for a, t in zip(whole, texts))


def test_words_between_line_breaks_are_not_cut():
    lines = [f"word{i}" for i in range(60_000)]
    separate = np.concatenate([wordhash.word_hashes(w) for w in lines])
    assert np.array_equal(wordhash.word_hashes("\n".join(lines)), separate)


def test_numbers_in_circles_are_no_letters():
    model = language.LanguageModel.__new__(language.LanguageModel)
    object.__setattr__(model, "languages", ["en"])
    assert model.predict("½ ² ① 7")[0] == "und"
