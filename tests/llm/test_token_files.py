"""Packed token ids: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmart.llm import tokens


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 1 << 16), st.integers(0, (1 << 64) - 1)), max_size=300))
def test_ids_survive_packing(ids):
    words, escaped, _ = tokens.pack_ids(np.array(ids, dtype=np.uint64))
    assert tokens.unpack_ids(words, escaped, len(ids)).tolist() == ids


def test_a_block_can_be_read_by_itself():
    ids = np.random.default_rng(1).integers(0, 50_000, 20_000).astype(np.uint64)
    words, escaped, starts = tokens.pack_ids(ids)
    size = tokens.BLOCK_WORDS
    block = tokens.unpack_ids(words[2 * size : 3 * size], escaped, int(starts[3] - starts[2]))
    assert (block == ids[starts[2] : starts[3]]).all()


def test_files_hold_what_the_tokenizer_says(spark):
    texts = ["Plain words, again words.", None, "", " two  spaces\n\n and lines \n", "words again 　x", "a" * 5000, "don't <|x|> 12 34"]
    rows = [(10 - i, t, 1) for i, t in enumerate(texts)] + [(4, texts[0], 2), (None, "no id", 3)]
    found = tokens.store_tokens(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    crc = lambda t: zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
    assert sorted((str(r["doc_id"]), r["ids_crc32"]) for r in found) == sorted((str(i), crc(t)) for i, t, _ in rows)
    found.sort(key=lambda r: r["start"])
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    assert [r["doc_id"] for r in found] == [None, 4, 4, 5, 6, 7, 8, 9, 10]
