"""Find phrases whose words stand together more often than their parts would suggest.

Phrases are mined as Toivonen proposed. A sample of the texts proposes those that may be
frequent. A pass over all texts then counts the proposed phrases and their negative border: every
phrase that was not proposed itself but whose two shorter parts, all words but the last and all
but the first, were. A phrase can't be frequent unless both of these are, so if the border holds
no frequent phrase, none was missed. What is found there joins the proposed phrases, and further
passes count what that adds to the border, until nothing is added.

Most border phrases are rare. The first pass therefore counts only their hashes, of which four bytes
an occurrence are shuffled. Phrases that share a hash are counted together, so none is underrated,
and those whose hash is frequent are counted exactly in the next pass, with what it adds to the
border.

Sets of phrases are sent to the executors as Bloom filters of fixed size. What they let through by
mistake is counted as well, so results are exact at any size; a full filter costs time only.

Everything is counted for each language by itself. A null language counts as UNKNOWN, a null text
as an empty one. Words are separated by spaces and tabs, phrases don't reach over punctuation or
line breaks, and only A-Z become lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridmart.llm.storage import stored
from gridmart.llm.wordhash import mix

MAX_WORDS = 4
MIN_COUNT = 30
UNKNOWN = "und"
PER_LANGUAGE = 2000
# A phrase is part of a longer one if that has at least this percentage of its occurrences.
PART_OF_PERCENT = 80
# Share of the texts in the sample. A phrase is proposed from SAMPLE_COUNT occurrences in it.
SAMPLE_SHARE = 0.125
SAMPLE_COUNT = 2
FILTER_BITS = 1 << 26
# Hashes are counted by their last 44 bits: 12 name the part that counts them, 32 are sent to it.
HASH_PARTS = 1 << 12
# The two places of a phrase in a filter are taken from these 44 bits.
FILTER_SHIFTS = (0, 18)
# So many hashes of a task are packed together, so that each part gets a long run of them.
PACKED_HASHES = 1 << 20
# The ranking of a language is drawn from the first ones of so many groups of its phrases.
RANKING_GROUPS = 64

PACKED = "part long, hashes binary"
COUNTS = "lang string, phrase string, hash long, n long"

_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b" \t")] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# About 1 MB of text, up to where a phrase must end.
_STRETCH = re.compile(rb"(?s).{1,1048576}[^.,;:!?\n\x0b\x0c\r]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class PhraseFilter:
    """A Bloom filter of phrases, given by their hashes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits  # 64 to a word

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """The filter of a table with a column hash. Spark sets the bits, and at most
        FILTER_BITS / 64 numbers reach the driver."""
        places = F.explode(F.array(*(F.shiftrightunsigned("hash", s).bitwiseAND(FILTER_BITS - 1) for s in FILTER_SHIFTS)))
        words = phrases.select(places.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        found = words.toArrow()
        bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for shift in FILTER_SHIFTS:
            at = (hashes >> np.uint64(shift)) & np.uint64(64 * len(self.bits) - 1)
            found &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        return PhraseFilter(self.bits | other.bits)

    def includes(self, other: PhraseFilter) -> bool:
        return not np.any(other.bits & ~self.bits)


class _Words:
    """The words of a text: the distinct ones, each place's word and the piece it stands in."""

    def __init__(self, data: bytes, lang: str):
        chars = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
        kinds = _KINDS[chars]
        inside = kinds == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts = edges[::2]
        offsets = np.concatenate(([0], np.cumsum(edges[1::2] - starts)))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(chars[inside])).dictionary_encode()
        self.distinct, self.at = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        hashes = np.fromiter((xxh3_64_intdigest(w) for w in self.distinct.to_pylist()), np.uint64, len(self.distinct))
        self.hashes, self.seed = hashes[self.at], np.uint64(xxh3_64_intdigest(lang))

    def phrase_hashes(self, size: int) -> np.ndarray:
        """Hash of the size words from each place on."""
        n = max(0, len(self.at) - size + 1)
        total = np.full(n, self.seed)
        for i in range(size):
            total = total * _BASE + self.hashes[i : i + n]
        return mix(total)

    def count(self, places: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(distinct phrases of size words at places, a place of each, their counts)."""
        keys = self.at[places]
        for i in range(1, size):
            if i > 1:  # numbers of the distinct beginnings leave room for one more word
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << 32 | self.at[places + i]
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        first = places[first]
        words = [self.distinct.take(pa.array(self.at[first + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())), first, counts


@dataclass(frozen=True)
class Choice:
    """The phrases that a pass counts: those that ``proposed`` calls for, both of their shorter parts
    being in it, but ``before`` doesn't, and those in ``frequent``, if that is to be counted now.
    Without filters all phrases are chosen."""

    sizes: range
    proposed: PhraseFilter | None = None
    before: PhraseFilter | None = None
    frequent: PhraseFilter | None = None
    count_frequent: bool = False

    def places(self, words: _Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, places, hashes) of the chosen phrases, hashes being those of all places."""
        both = lambda parts: parts[:-1] & parts[1:]
        shorter = None
        for size in self.sizes:
            hashes = words.phrase_hashes(size)
            if not len(hashes):
                return
            whole = words.pieces[: len(hashes)] == words.pieces[size - 1 :]
            if size == 1:
                chosen = whole if self.before is None else np.zeros(len(hashes), dtype=bool)
            elif self.proposed is None:
                chosen = whole
            else:
                chosen = whole & both(self.proposed.has(shorter))
                if self.before is not None:
                    chosen[chosen] = ~both(self.before.has(shorter))[chosen]
            if self.frequent is not None:
                known = self.frequent.has(hashes) & whole
                chosen = chosen | known if self.count_frequent else chosen & ~known
            yield size, np.flatnonzero(chosen), hashes
            shorter = hashes


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    langs = batch.column("lang")
    for lang in langs.unique().to_pylist():
        texts = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.large_binary())
        for stretch in _STRETCH.finditer(b"\n".join(texts.to_pylist())):
            yield lang, _Words(stretch[0], lang)


def packed_hashes(hashes: np.ndarray, min_count: int) -> pa.RecordBatch:
    """(part, hashes) of hashes, four bytes for each. More than min_count equal ones tell no more than
    min_count of them, so the others are left out."""
    hashes = np.sort(hashes & np.uint64((HASH_PARTS << 32) - 1))
    kept = np.ones(len(hashes), dtype=bool)
    kept[min_count:] = hashes[min_count:] != hashes[:-min_count]
    hashes = hashes[kept]
    parts, starts = np.unique(hashes >> np.uint64(32), return_index=True)
    offsets = pa.py_buffer((4 * np.append(starts, len(hashes))).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(hashes.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), packed], names=["part", "hashes"])


def frequent_hashes(texts: DataFrame, choice: Choice, min_count: int) -> DataFrame:
    """The hashes, cut to 44 bits, that the chosen phrases in texts (lang, text) have min_count times."""
    shared = texts.sparkSession.sparkContext.broadcast(choice)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, words in _stretches(batch):
                for _, places, hashes in shared.value.places(words):
                    waiting.append(hashes[places])
                    size += len(places)
                if size >= PACKED_HASHES:
                    yield packed_hashes(np.concatenate(waiting), min_count)
                    waiting, size = [], 0
        if size:
            yield packed_hashes(np.concatenate(waiting), min_count)

    def count(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(group["hashes"].to_pylist()), dtype=np.uint32))
        last = hashes[min_count - 1 :]
        often = np.unique(last[last == hashes[: len(last)]]).astype(np.int64)
        return pa.table({"hash": often | key[0].as_py() << 32})

    return texts.mapInArrow(pack, PACKED).groupBy("part").applyInArrow(count, "hash long")


def count_phrases(texts: DataFrame, choice: Choice) -> DataFrame:
    """(lang, phrase, hash, n) of the chosen phrases in texts (lang, text). The empty phrase has the
    number of all words, if frequent phrases are counted."""
    shared = texts.sparkSession.sparkContext.broadcast(choice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _stretches(batch):
                found = []
                for size, places, hashes in shared.value.places(words):
                    if len(places):
                        phrases, first, counts = words.count(places, size)
                        found.append((phrases, hashes[first], counts))
                if shared.value.count_frequent:
                    found.append((pa.array([""], pa.large_string()), np.zeros(1, np.uint64), np.array([len(words.at)])))
                for phrases, hashes, counts in found:
                    columns = [pa.array([lang] * len(phrases)), phrases.cast(pa.string()), pa.array(hashes.view(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "hash", "n"])

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.max("hash").alias("hash"), F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to MAX_WORDS words that occurs min_count times in a
    language, overlapping occurrences included. The empty phrase has the number of all words."""
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).cast("string").alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = range(1, MAX_WORDS + 1)
    before = PhraseFilter.of(frequent_hashes(texts.sample(SAMPLE_SHARE, seed=0), Choice(sizes[:-1]), SAMPLE_COUNT))
    frequent = PhraseFilter.of(frequent_hashes(texts, Choice(sizes, before), min_count))
    proposed, passes = before | frequent, []
    while not passes or not before.includes(proposed):
        choice = Choice(sizes, proposed, before, frequent, count_frequent=not passes)
        found = count_phrases(texts, choice).where((F.col("n") >= min_count) | (F.col("phrase") == ""))
        passes.append(stored(found, "phrase-counts"))
        parts = passes[-1].where((F.col("phrase") != "") & (n_words(F.col("phrase")) < MAX_WORDS))
        before, proposed = proposed, proposed | PhraseFilter.of(parts)
    return reduce(DataFrame.unionByName, passes).select("lang", "phrase", "n")


def n_words(phrase: Column) -> Column:
    return F.char_length(phrase) - F.char_length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1


def best_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score to phrases (lang, phrase, a): the counts of the two parts into which a
    phrase falls at its weakest cut, and 2,000,000 a / (l + r), rounded down."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), n_words(F.col("phrase")) - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.substring(F.col("phrase"), F.char_length("first") + 2, F.char_length("phrase")))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """The phrases (lang, phrase, a) that don't mostly occur as part of one longer phrase."""
    words, size = F.split("phrase", " "), n_words(F.col("phrase"))
    spans = [(start, n) for n in range(2, MAX_WORDS) for start in range(1, MAX_WORDS - n + 2)]
    parts = F.array(*(F.when((size > n) & (size >= start + n - 1), F.array_join(F.slice(words, start, n), " ")) for start, n in spans))
    longer = phrases.select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("whole")).where("phrase is not null")
    most = longer.groupBy("lang", "phrase").agg(F.max("whole").alias("whole"))
    apart = F.expr(f"whole is null or 100 * cast(whole as decimal(20, 0)) < {PART_OF_PERCENT} * cast(a as decimal(20, 0))")
    return phrases.join(most, ["lang", "phrase"], "left").where(apart).drop("whole")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = PER_LANGUAGE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of each language.

    a counts the phrase, l and r its parts, n all words of the language. Phrases of equal score
    are ranked by a and then by their bytes. Only these columns are returned, whatever docs has.
    """
    counts = frequent_phrases(docs, text_col, lang_col, min_count)
    phrases = counts.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a")
    scored = best_cuts(without_parts(phrases), counts.where("phrase != ''"))
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
