"""Replacing tables: readers find complete contents, whatever happens to a writer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridmart.sources.warehouse import PublishedTables, Versions, Warehouse


def _failing(spark):
    return spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        wh.replace(_failing(spark), "t")
    assert not wh.exists("t")
    wh.replace(spark.range(5), "t")
    before = wh.read("t")
    with pytest.raises(Exception, match="stopped"):
        wh.replace(_failing(spark), "t")
    assert wh.read("t").count() == 5
    wh.replace(wh.read("t").where("id < 2"), "t")  # a table may be made from itself
    assert wh.read("t").count() == 2 and before.count() == 5


def test_published_tables_change_together(spark, tmp_path):
    published = PublishedTables(spark, str(tmp_path / "published"))
    with pytest.raises(FileNotFoundError):
        published.latest()
    with published.new() as wh:
        wh.replace(spark.range(1), "a")
        wh.replace(spark.range(1), "b")
    with pytest.raises(RuntimeError), published.new() as wh:
        wh.replace(spark.range(2), "a")
        raise RuntimeError("stopped between two tables")
    reader = PublishedTables(spark.newSession(), published.root)
    assert [reader.latest().read(n).count() for n in "ab"] == [1, 1]
    with published.new() as wh:
        wh.replace(spark.range(3), "a")
        assert reader.latest().read("a").count() == 1
        wh.replace(spark.range(3), "b")
    assert [reader.latest().read(n).count() for n in "ab"] == [3, 3]


def test_the_version_begun_last_wins(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with versions.new():
        with versions.new() as later:
            pass
    assert versions.latest() == later


def test_tables_are_found_by_name_in_other_sessions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for n in (3, 4):
        wh.replace(spark.range(n).withColumn("part", F.col("id") % 2), "published_by_name", ("part",))
        wh.publish("published_by_name", ("part", "id"))
        found = spark.newSession().table("published_by_name")
        assert (found.columns, found.count()) == (["part", "id"], n)
