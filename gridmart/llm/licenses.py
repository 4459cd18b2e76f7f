"""Find licence notices in texts, with Spark's own functions only.

A text is read through overlapping windows of WINDOW words. A window's MinHash
is, for each of BANDS hash functions, the smallest hash of its word pairs. A
notice that lies anywhere in a text shares at least 4 in 9 pairs with some window,
so the chance that no band matches one of the notice's own is below 1 in
100,000. Notices retrieved this way are compared exactly: the share of their
five-word shingles that the text has at that place.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 10
STEP = 5
BANDS = 20
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
SEPARATOR = r"[^\p{L}\p{N}]+"

# Notices by which texts state their licence, of five words or more.
NOTICES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Released under CC0 1.0 Universal",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
}
_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
# Passages of the standard headers and full texts. Each full text has at least one.
PASSAGES = (
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "CC0 1.0 Universal Creative Commons Corporation is not a law firm and does not provide legal services"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0 The accompanying program is provided under the terms of this Eclipse Public License"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this Eclipse Public License"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation"),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("MIT", "licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages"),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SEPARATOR), lambda w: w != "")


def _windows(pairs: Column, starts: Column) -> Column:
    """Array of the windows at starts: the first word ``at`` and the band
    values, the smallest hash of the window's pairs under each of BANDS seeds."""
    least = lambda own, seed: F.array_min(F.transform(own, lambda pair: F.xxhash64(pair, F.lit(seed))))
    bands = lambda at: F.transform(F.array(F.slice(pairs, at + 1, WINDOW - 1)), lambda own: F.array(*(least(own, seed) for seed in range(BANDS))))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.get(bands(at), F.lit(0)).alias("bands")))


def _run(pairs: Column, at: Column) -> Column:
    """Hash of the SHINGLE_WORDS words from at on, by their pairs."""
    return F.xxhash64(*(F.get(pairs, at + i) for i in range(SHINGLE_WORDS - 1)))


def _starts(pairs: Column, first: list[int], runs: list[int]) -> Column:
    """The windows, STEP words apart, at any of the known runs of SHINGLE_WORDS
    words, which begin with the pairs in first. A text without such a run has no
    shingle of a notice."""
    places = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(first), i)), lambda i: i.isNotNull())
    places = F.transform(F.filter(places, lambda i: _run(pairs, i).isin(runs)), lambda i: i - i % STEP)
    return F.filter(F.array_distinct(F.concat(places, F.transform(places, lambda i: i - STEP))), lambda at: at >= 0)


def _read(rows: DataFrame, text: Column) -> DataFrame:
    """Add the ``words`` of a text and the hashes of its word ``pairs``."""
    pair = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1))
    places = F.when(F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2)).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("words", _words(F.coalesce(text, F.lit("")))).withColumn("pairs", F.transform(places, pair))


def _shingles(words: Column) -> Column:
    places = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
    return F.array_distinct(F.transform(places, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Mapping[str, str] | Iterable[tuple[str, str]] = (*NOTICES.items(), *PASSAGES)) -> DataFrame:
    """(id, license, containment, start_word) of the notices found in each text,
    at the place where most of the notice is there, the first of several.

    notices is a fixed list, which every executor gets; a licence may have
    several. Texts that are null or
    have fewer than five words hold none, as do notices that short. Rows that
    repeat an id count as one document.
    """
    spark = docs.sparkSession
    given = [(i, *n) for i, n in enumerate(notices.items() if isinstance(notices, Mapping) else notices)]
    known = _read(spark.createDataFrame(given, "number int, license string, notice string"), F.col("notice"))
    known = known.where(F.size("words") >= SHINGLE_WORDS)
    every = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - WINDOW))
    windows = known.select("number", "pairs", F.explode(_windows(F.col("pairs"), every)).alias("window"))
    bands = windows.select("number", F.explode("window.bands").alias("value")).distinct()
    values = [row["value"] for row in bands.select("value").distinct().collect()]
    at = F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at")
    runs = known.select("pairs", at).select(F.get("pairs", F.col("at")), _run(F.col("pairs"), F.col("at"))).distinct().collect()
    longest = max((2 * len(notice.split()) for _, _, notice in given), default=0)

    rows = _read(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.col("text"))
    hit = lambda w: F.exists(w["bands"], lambda value: value.isin(values))
    hits = F.filter(_windows(F.col("pairs"), _starts(F.col("pairs"), sorted({r[0] for r in runs}), [r[1] for r in runs])), hit)

    def place(window: Column) -> Column:
        first = F.greatest(F.lit(0), window["at"] - longest)
        return F.struct(first.alias("first"), F.slice("words", first + 1, F.lit(2 * longest + WINDOW)).alias("place"), window["bands"].alias("bands"))

    near = rows.select("id", F.explode(F.transform(hits, place)).alias("near")).select("id", "near.*")
    near = near.select("id", "first", "place", F.explode("bands").alias("value"))
    retrieved = near.join(F.broadcast(bands), "value").select("id", "number", "first", "place").distinct()
    own = known.select("number", "license", _shingles(F.col("words")).alias("own"), F.col("words").alias("notice"))
    share = F.size(F.array_intersect("own", _shingles(F.col("place")))) / F.size("own")
    matches = retrieved.where(F.size("place") >= SHINGLE_WORDS).join(F.broadcast(own), "number").withColumn("containment", share)
    matches = matches.where(F.col("containment") >= MIN_CONTAINMENT)
    shingle_at = F.array_position(
        F.transform(F.sequence(F.lit(1), F.size("place") - (SHINGLE_WORDS - 1)), lambda i: F.array_contains("own", F.array_join(F.slice("place", i, SHINGLE_WORDS), " "))), True
    )
    matches = matches.select("id", "license", "containment", (F.col("first") + shingle_at - 1).cast("long").alias("start_word"))
    # Notices that differ in a version or a word share most shingles; the best one counts.
    here = Window.partitionBy("id").orderBy("start_word").rangeBetween(1 - SHINGLE_WORDS, SHINGLE_WORDS - 1)
    matches = matches.withColumn("most", F.max("containment").over(here)).where("containment = most")
    best = F.min(F.struct((-F.col("containment")).alias("less"), "start_word"))
    return matches.groupBy(F.col("id").alias(id_col), "license").agg(best.alias("best")).select(
        id_col, "license", (-F.col("best.less")).alias("containment"), "best.start_word"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
