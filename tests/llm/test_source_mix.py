"""Targets, quotas and draws of the source mix."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gridmart.llm import mixing


def _targets(sizes):
    """Share by weight, and share again what exceeds three times a size."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = {n for n in open_ if share[n] > 3 * sizes[n]}
        if not over:
            return target | share
        target |= {n: 3.0 * sizes[n] for n in over}
        left -= sum(target[n] for n in over)
        open_ -= over
    return target


def test_targets_follow_the_weights_up_to_three_times_the_size(spark):
    sizes = {"a": 500, "b": 3, "c": 10, "d": 400, "é": 0, None: 70}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    expected = _targets(sizes)
    assert found.keys() == expected.keys() and all(abs(found[n] - expected[n]) < 1e-6 for n in found)


def test_quotas_are_split_exactly_and_evenly(spark):
    quotas = [(0, 40), (1, 0), (2, 13), (3, 7)]
    rows = mixing.split_quotas(spark.createDataFrame(quotas, "source_no int, quota long"), 7).collect()
    by_source, by_shard = Counter(), Counter()
    for r in rows:
        assert r["blocks"] >= 0
        by_source[r["source_no"]] += r["blocks"]
        by_shard[r["shard"]] += r["blocks"]
    assert dict(by_source) == dict(quotas)
    assert len(by_shard) == 7 and max(by_shard.values()) - min(by_shard.values()) <= 1


def test_each_source_comes_near_its_target(spark):
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "other")
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 40).cast("int")), " ").alias("text"), F.lit(1).alias("target")
    )
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    size = lambda df: {r[0]: r[1] for r in df.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()}
    expected = _targets(size(docs))
    taken = size(mixed)
    assert all(abs(taken[n] - expected[n]) <= 5 for n in expected)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix_documents(docs).collect())
    assert mixing.mix_documents(docs.limit(0)).count() == 0
