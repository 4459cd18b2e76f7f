"""Find benchmark items that leaked into documents.

Every document is read through windows of a few words, one at each word, and
every window gets a SimHash of its word pairs. An index over blocks of the
items' own fingerprints finds all windows within MAX_DISTANCE bits. The items have
so many windows that every copy of MIN_SIMILARITY has at least one without an
edit. All places of an item's length around a window found are then compared with
the item exactly, as weighted shingles.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.wordhash import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A fingerprint is cut into blocks, and each is looked up with up to
# BLOCK_RADIUS of its bits changed. More than MAX_DISTANCE differing bits are
# needed for every block to differ in more than BLOCK_RADIUS.
BLOCKS = ((0, 22), (22, 21), (43, 21))
BLOCK_RADIUS = 2
MAX_DISTANCE = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1
# Items share window sizes that grow by this factor.
SIZE_STEP = 1.5
# Words fingerprinted at a time.
STRETCH = 1 << 14
# Shingle weights are whole multiples of one over this, so that sums are exact.
WEIGHT_UNIT = 1 << 32

LEAKS = "array<struct<item_id: long, similarity: double, start_word: long>>"


def window_size(n_words: int) -> int:
    """The largest shared window size of at most n_words words, 2 at least."""
    size = 2
    while (larger := int(np.ceil(size * SIZE_STEP))) <= n_words:
        size = larger
    return size


def unedited_run(words: np.ndarray, weights: np.ndarray) -> int:
    """Number of successive words of an item that any copy of MIN_SIMILARITY has
    unchanged somewhere, given the weights of the item's shingles.

    A copy as long as the item has at least the fewest shingles that weigh
    enough. Where it leaves the item's order, size - 1 of its shingles are
    foreign, unless the item itself repeats the words around that place.
    """
    size = min(SHINGLE_WORDS, len(words))
    heaviest = np.cumsum(np.sort(weights)[::-1])
    kept = int(np.searchsorted(heaviest / heaviest[-1], MIN_SIMILARITY)) + 1
    breaks = 0
    if size > 1 and len(words) > size:
        _, counts = np.unique(shingle_hashes(words, size - 1), return_counts=True)
        breaks = (len(words) - size + 1 - kept) // (size - 1) + int(counts[counts > 1].sum())
    return -(-kept // (breaks + 1)) + size - 1


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of size words, two at least, by its word pairs."""
    return _majorities(_running_ones(shingle_hashes(words, 2), size), size)


def _running_ones(pairs: np.ndarray, largest: int) -> np.ndarray:
    """Row i counts each bit's ones in the first i pairs. Counts wrap around,
    which differences over up to largest words undo."""
    kind = np.uint8 if largest < 256 else np.uint32
    sums = np.zeros((len(pairs) + 1, 64), dtype=kind)
    np.cumsum(np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=kind, out=sums[1:])
    return sums


def _majorities(sums: np.ndarray, size: int) -> np.ndarray:
    pairs = size - 1
    ones = sums[pairs:] - sums[:-pairs]
    return np.packbits(ones > pairs // 2, axis=1).view(np.uint64).ravel()


class _Fingerprints:
    """The windows of the items of one window size, found by near fingerprints."""

    def __init__(self, size: int, windows: list[tuple[int, int]]):
        self.size = size
        self.prints = np.array([w[0] for w in windows], dtype=np.uint64)
        self.items = np.array([w[1] for w in windows])
        self.blocks = []
        for shift, width in BLOCKS:
            flips = [sum(1 << b for b in bits) for r in range(BLOCK_RADIUS + 1) for bits in itertools.combinations(range(width), r)]
            keys = (self._block(self.prints, shift, width)[:, None] ^ np.array(flips, dtype=np.int32)).ravel()
            order = np.argsort(keys, kind="stable")
            # Most block values belong to no window. One bit for each value tells.
            used = np.zeros(1 << width, dtype=bool)
            used[keys] = True
            self.blocks.append((shift, width, np.packbits(used, bitorder="little"), keys[order], (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _block(prints: np.ndarray, shift: int, width: int) -> np.ndarray:
        return ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int32)

    def near(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """(position in prints, item) of all pairs within MAX_DISTANCE bits."""
        found: set[tuple[int, int]] = set()
        for shift, width, used, keys, windows in self.blocks:
            block = self._block(prints, shift, width)
            at = np.flatnonzero((used[block >> 3] >> (block & 7).astype(np.uint8)) & 1)
            low = np.searchsorted(keys, block[at])
            many = np.searchsorted(keys, block[at], side="right") - low
            place = np.repeat(at, many)
            window = windows[np.arange(len(place)) + np.repeat(low - np.cumsum(many) + many, many)]
            close = np.bitwise_count(prints[place] ^ self.prints[window]) <= MAX_DISTANCE
            found.update(zip(place[close].tolist(), self.items[window[close]].tolist()))
        return found


class BenchmarkIndex:
    """Items of a benchmark, indexed by the fingerprints of their windows.

    An item's windows are so close that each of its unedited runs holds one.
    Shingles are weighted by how few items have them, so phrases that many items
    share count little. Items of fewer than two words match nothing.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        self.ids, self.words = [], []
        for item_id, text in items:
            if len(words := word_hashes(text)) > 1:
                self.ids.append(item_id)
                self.words.append(words)
        self.shingles = [np.unique(shingle_hashes(w, SHINGLE_WORDS)) for w in self.words]
        every, counts = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]), return_counts=True)
        weights = np.rint(np.log1p(len(self.ids) / counts) * WEIGHT_UNIT).astype(np.int64)
        self.weights = [weights[np.searchsorted(every, s)] for s in self.shingles]
        by_size: dict[int, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.words):
            run = unedited_run(words, self.weights[i])
            # Shorter windows than the run can stand further apart.
            size = window_size(run if run == len(words) else max(2, run * 3 // 4))
            prints = window_fingerprints(words, size)[:: run - size + 1]
            by_size.setdefault(size, []).extend((window, i) for window in prints)
        self.sizes = [_Fingerprints(size, windows) for size, windows in sorted(by_size.items())]

    def similarities(self, item: int, words: np.ndarray) -> np.ndarray:
        """Share of the item's shingle weight at each place of its length in
        words, or in all of them if they are fewer. Repeated shingles count once."""
        own, size = self.shingles[item], min(SHINGLE_WORDS, len(self.words[item]))
        if len(words) < size:
            return np.zeros(1)
        shingles = shingle_hashes(words, size)
        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        weights = np.where(own[at] == shingles, self.weights[item][at], 0)
        order = np.argsort(shingles, kind="stable")
        again = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
        before = np.full(len(shingles), -1)
        before[order[again + 1]] = order[again]
        # A shingle adds its weight to the places that have it but not the one before.
        span = min(len(self.words[item]) - size + 1, len(shingles))
        here = np.arange(len(shingles))
        sums = np.zeros(len(shingles) + 1, dtype=np.int64)
        np.add.at(sums, np.maximum(before, here - span) + 1, weights)
        sums[1:] -= weights
        return np.cumsum(sums)[: len(shingles) - span + 1] / self.weights[item].sum()

    def leaks(self, texts: Iterable[str | None]) -> list[list[tuple[int, float, int]]]:
        """For each text (item id, similarity, first word) of the items found in
        it, each at its most similar place; the first such place if there are
        several."""
        found, some, n = [], [], 0
        for text in texts:
            some.append(word_hashes(text))
            n += len(some[-1])
            if n >= STRETCH:
                found += self._leaks(some)
                some, n = [], 0
        return found + self._leaks(some) if some else found

    def _leaks(self, texts: list[np.ndarray]) -> list[list[tuple[int, float, int]]]:
        words, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
        places: dict[tuple[int, int], list[tuple[int, int]]] = {}
        pairs = shingle_hashes(words, 2) if len(words) > 1 and self.sizes else words[:0]
        for at in range(0, len(pairs), STRETCH):
            sums = _running_ones(pairs[at : at + STRETCH + self.sizes[-1].size - 2], self.sizes[-1].size)
            for index in self.sizes:
                for place, item in index.near(_majorities(sums, index.size)) if len(sums) >= index.size else ():
                    text = int(np.searchsorted(ends, at + place, side="right"))
                    start = at + place - int(ends[text]) + len(texts[text])
                    if start + index.size <= len(texts[text]):
                        around = len(self.words[item])
                        places.setdefault((text, item), []).append((max(0, start + index.size - around), start + around))
        found: list[list[tuple[int, float, int]]] = [[] for _ in texts]
        for (text, item), spans in sorted(places.items()):
            best, place = 0.0, 0
            for start, end in _joined(spans):
                shares = self.similarities(item, texts[text][start:end])
                if (most := float(shares.max())) > best:
                    best, place = most, start + int(np.argmax(shares))
            if best >= MIN_SIMILARITY:
                found[text].append((self.ids[item], best, place))
        return found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    return joined


@functools.lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str | None], ...]) -> BenchmarkIndex:
    """The index of a benchmark, built once in each Python worker."""
    return BenchmarkIndex(items)


def find_leaks(spark: SparkSession, benchmark: DataFrame, text: Column, id_col: str = "item_id") -> Column:
    """Array of the benchmark items (item_id, similarity, start_word) that a
    text column holds, empty where there are none.

    The benchmark is an evaluation set of fixed size, not data that grows with
    the corpus, and is sent to every executor.
    """
    items = benchmark.select(F.col(id_col).cast("long"), "text").collect()
    shared = spark.sparkContext.broadcast(tuple(tuple(row) for row in items))

    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "similarity", "start_word"), x)) for x in leaks] for leaks in _index(shared.value).leaks(texts)], dtype=object)

    return leaks(text)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) of every benchmark item found
    in a document."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_leaks(spark, spark.read.parquet(f"{folder}/benchmark.parquet"), F.col("text"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.where(F.size(find_leaks(spark, benchmark, F.col("text"))) == 0)
