"""Fingerprints, their links and components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from gridmart.llm import simhash
from gridmart.llm.components import connected_components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four  one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.simhash(text) % (1 << 64) == expected
    assert simhash.simhash("one two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("distance,crowded", [(0, 512), (1, 512), (2, 512), (1, 2), (2, 2)])
def test_links_give_the_components_of_all_near_pairs(spark, distance, crowded):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for _ in range(120):
        prints.add(draw.choice(sorted(prints)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, bits long"), distance, crowded)
    near = [(i, j) for i, p in rows for j, q in rows if i < j and ((p ^ q) % (1 << 64)).bit_count() <= distance]
    nodes = [i for i, _ in rows]
    assert _roots(nodes, [tuple(r) for r in links.collect()]) == _roots(nodes, near)


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "a b c d", None), (9, "q r s t u", "y"), (7, None, "z"), (8, "", "z"), (None, "a b c d", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
