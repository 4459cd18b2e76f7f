"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Fingerprints are compared through bit counts: each block of a fingerprint is
mapped to the numbers of ones in its overlapping two-bit segments. A differing
bit changes such counts, so two fingerprints that differ in d bits have equal
counts in at least one of d + 1 blocks. Only fingerprints that meet in such a
grid cell are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.components import connected_components
from gridmart.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Grid cells with more fingerprints than this are linked through shared
# neighbours instead of pair by pair.
CROWDED_CELL = 512


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; a text without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, n = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for at in range(0, n, 1 << 16):
        stop = min(n, at + (1 << 16))
        shingles = map(b" ".join, zip(*(words[at + i : stop + i] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=stop - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _cells(bits: Column, max_distance: int) -> Column:
    """One grid cell per block: the block's number and, for its overlapping
    two-bit segments, which hold one 1 and which hold two."""
    edges = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    cells = []
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        block = F.shiftrightunsigned(bits, low).bitwiseAND((1 << (high - low)) - 1 if high - low < 64 else -1)
        after = F.shiftleft(block, 1)
        cells.append(F.struct(F.lit(number).alias("block"), block.bitwiseXOR(after).alias("ones"), block.bitwiseAND(after).alias("twos")))
    return F.array(*cells)


def _meeting_points(bits: Column, max_distance: int) -> Column:
    """Values shared by two fingerprints exactly if they differ in at most
    max_distance bits, for a distance of 1 or 2. At most 65 fingerprints have
    any one value."""
    if max_distance == 2:
        return F.array(
            F.struct(F.lit(0).alias("bit"), bits.alias("value")),
            *(F.struct(F.lit(0).alias("bit"), bits.bitwiseXOR(_bit(i)).alias("value")) for i in range(64)),
        )
    return F.array(*(F.struct(F.lit(i).alias("bit"), bits.bitwiseOR(_bit(i)).alias("value")) for i in range(64)))


def _bit(i: int) -> Column:
    return F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED_CELL) -> DataFrame:
    """(a, b): ids linked by fingerprints that differ in 1 to max_distance bits.

    prints has distinct fingerprints ``bits`` with one ``id`` each. Links that
    follow from others may be left out; the connected components are exact.
    A distance of 0 links nothing here, since equal fingerprints are one row.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("fingerprints are linked at a distance of 0, 1 or 2 bits")
    cells = prints.select("id", "bits", F.explode(_cells(F.col("bits"), max_distance)).alias("cell"))
    full = cells.groupBy("cell").count().where(F.col("count") > 1)
    full = stored(full, "simhash-cells")
    few, many = full.where(F.col("count") <= crowded).select("cell"), full.where(F.col("count") > crowded).select("cell")
    shared = stored(cells.join(few, "cell"), "simhash-shared")
    a, b = shared.alias("a"), shared.alias("b")
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance
    pairs = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits")) & close)
    pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    if max_distance == 0 or many.isEmpty():
        return pairs
    crowd = cells.join(many, "cell").select("id", "bits").distinct()
    met = crowd.select("id", F.explode(_meeting_points(F.col("bits"), max_distance)).alias("point"))
    groups = met.groupBy("point").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    return pairs.union(groups.select("a", F.explode("ids").alias("b")).where("a <> b"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowded: int = CROWDED_CELL,
) -> DataFrame:
    """(id, bits, component_id) per row of docs: the fingerprint and the
    smallest id that can be reached over links of at most max_distance bits.

    Rows without an id get the component of their fingerprint but never name
    one; a component of such rows alone has a null component_id. Rows that
    repeat an id are kept.
    """
    prints = stored(docs.select(F.col(id_col), simhash_column(F.col(text_col), shingle_words).alias("bits")), "simhash-prints")
    own = stored(prints.groupBy("bits").agg(F.min(id_col).alias("id")), "simhash-distinct")
    links = fingerprint_links(own.where("id is not null"), max_distance, crowded)
    roots = connected_components(links, "a", "b").select(F.col("node").alias("id"), "root")
    groups = own.join(roots, "id", "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "bits").select(id_col, "bits", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the
    smallest id. Rows without an id stay, and rows that repeat an id stay or go
    together."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
