"""Token ids of documents in word-aligned binary blocks.

Ids are packed into 64-bit words. The top four bits of a word select how many
ids it holds and how wide they are; the other 60 hold the ids, the first one
lowest. An id of more than 60 bits is escaped: its word has its place in a list
of such ids. Every BLOCK_WORDS words begin a block, and
the number of ids before each block is stored, so any block can be decoded by
itself and all its words at once.

Files are Parquet tables of segments. A segment holds the ids of successive
documents with each document's id and number of tokens.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmart.llm.storage import new_path

# (ids in a word, bits of each) by selector. Selector 0 is the escape.
LAYOUTS = ((1, 64), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
BLOCK_WORDS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
# A segment is closed once it has this many ids; one longer document makes a
# segment of its own.
SEGMENT_IDS = 1 << 18
# Words whose ids a Python worker remembers, those used last.
CACHED_WORDS = 600_000
# New words that the tokenizer gets as one text.
WORDS_AT_ONCE = 50
TEXTS_AT_ONCE = 2048


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, escaped ids, number of ids before each block) of unsigned ids."""
    n, longest = len(ids), LAYOUTS[1][0]
    widest = np.zeros(n + longest, dtype=np.uint8)
    widest[:n] = _widths(ids)
    layout, reach = np.zeros(n, dtype=np.uint8), 1
    for selector in range(len(LAYOUTS) - 1, 0, -1):
        count, width = LAYOUTS[selector]
        if more := count - reach:
            widest, reach = np.maximum(widest[:-more], widest[more:]), count
        layout[widest[:n] <= width] = selector
    starts, at, chosen = [], 0, layout.tobytes()
    counts = bytes(count for count, _ in LAYOUTS)
    while at < n:
        starts.append(at)
        at += counts[chosen[at]]
    starts = np.array(starts, dtype=np.int64)
    padded = np.concatenate((ids.astype(np.uint64), np.zeros(longest, np.uint64)))
    selected = layout[starts]
    escaped = padded[starts[selected == 0]]
    words = selected.astype(np.uint64) << np.uint64(60)
    words[selected == 0] = np.arange(len(escaped), dtype=np.uint64)
    for selector in np.unique(selected[selected > 0]):
        count, width = LAYOUTS[selector]
        mine = np.flatnonzero(selected == selector)
        for j in range(count):
            words[mine] |= padded[starts[mine] + j] << np.uint64(j * width)
    return words, escaped, starts[::BLOCK_WORDS]


@functools.cache
def _width_table() -> np.ndarray:
    return _search_widths(np.arange(1 << 16, dtype=np.uint64))


def _search_widths(ids: np.ndarray) -> np.ndarray:
    limits = np.array([1 << width for _, width in LAYOUTS[1:]], dtype=np.uint64)
    return np.array([width for _, width in LAYOUTS[1:]] + [64], dtype=np.uint8)[np.searchsorted(limits, ids, side="right")]


def _widths(ids: np.ndarray) -> np.ndarray:
    """The least width of LAYOUTS that holds each id, 64 beyond 60 bits."""
    small = len(ids) and int(ids.max()) < 1 << 16
    return _width_table()[ids] if small else _search_widths(ids.astype(np.uint64))


def unpack_ids(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The first n ids of words, which may be all or those of some blocks."""
    selected = (words >> np.uint64(60)).astype(np.uint8)
    counts = np.array([count for count, _ in LAYOUTS], dtype=np.int64)[selected]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.uint64)
    for selector in np.unique(selected):
        mine = np.flatnonzero(selected == selector)
        packed = words[mine]
        if selector == 0:
            out[starts[mine]] = escaped[packed.astype(np.int64)]
            continue
        count, width = LAYOUTS[selector]
        for j in range(count):
            out[starts[mine] + j] = (packed >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    return out[:n]


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizer never joins a word with what stands before a single space or
    line break, so a text is cut there and each distinct word of a batch of
    texts is encoded once. The words used last are remembered. A word after a
    line break keeps it, one after a space doesn't keep the space.
    """

    _BOUNDARY = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
    _WORD = r"^\n?\S"
    # White space inside a word, or what may be a special token.
    _ODD = r"(?s)..*[ \n]|<\|"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        # Byte-level vocabularies write a space as Ġ and a line break as Ċ.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith(("Ġ", "Ċ")) for i in range(size)])
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _learn(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, WORDS_AT_ONCE in a text and odd ones alone."""
        odd = pc.match_substring_regex(words, self._ODD).to_numpy(zero_copy_only=False)
        order = np.argsort(odd, kind="stable")
        plain = len(words) - int(odd.sum())
        words = words.take(pa.array(order))
        before, after = pa.scalar("", words.type), pa.scalar(" ", words.type)
        spaced = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise(before, words, after))
        # Words lie one after the other in memory, so every WORDS_AT_ONCE-th edge makes a text.
        edges = np.concatenate((np.arange(0, plain, WORDS_AT_ONCE), np.arange(plain, len(words) + 1)))
        _, offsets, chars = spaced.buffers()
        offsets = np.frombuffer(offsets, np.int64)[edges + spaced.offset] if len(words) else np.zeros(1, np.int64)
        groups = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(offsets), chars)
        found = self._tokens(groups.to_pylist())
        ids, ends = np.concatenate([np.zeros(0, "<u4"), *found]), np.cumsum([0, *map(len, found)])
        together = len(found) - (len(words) - plain)
        starts = np.concatenate((np.flatnonzero(self.begins[ids[: ends[together]]]), ends[together:]))
        if len(starts) != len(words) + 1:
            raise ValueError("the tokenizer joins words over a space or line break")
        learned = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(4 * starts), pa.py_buffer(ids)])
        return learned.take(pa.array(np.argsort(order)))

    def _tokens(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, null for what is no word."""
        known = pc.index_in(words, self.words)
        new = pc.and_(known.is_null(), pc.match_substring_regex(words, self._WORD))
        learned = self._learn(words.filter(new))
        place = known.fill_null(-1).to_numpy().astype(np.int64)
        new = new.to_numpy(zero_copy_only=False)
        place[new] = len(self.ids) + np.arange(len(learned))
        ids = pa.concat_arrays([self.ids, learned]).take(pa.array(place, mask=place < 0))
        rest = np.delete(np.arange(len(self.words)), known.drop_null().to_numpy())[: max(0, CACHED_WORDS - len(words))]
        self.words, self.ids = pa.concat_arrays([words, self.words.take(pa.array(rest))]), pa.concat_arrays([ids, self.ids.take(pa.array(rest))])
        return ids

    def _encode_cut(self, cut: pa.Array) -> tuple[list[bytes], np.ndarray]:
        """Ids of texts that are cut into lists of words, and which of the
        texts have something other than words after the first."""
        starts = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        ids = self._ids(words.dictionary).take(words.indices)
        missing = ids.is_null().to_numpy(zero_copy_only=False).copy()
        missing[starts[:-1]] = False
        before = np.concatenate(([0], np.cumsum(missing)))
        _, edges, data = ids.buffers()
        edges, data = np.frombuffer(edges, np.int64), memoryview(data or b"")
        firsts = self._tokens(words.dictionary.take(words.indices.take(pa.array(starts[:-1]))).to_pylist())
        texts = [first.tobytes() + data[a:b] for first, a, b in zip(firsts, edges[starts[:-1] + 1].tolist(), edges[starts[1:]].tolist())]
        return texts, before[starts[1:]] > before[starts[:-1]]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; none for a null or empty one."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        found, wrong = self._encode_cut(pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " "))
        if wrong.any():  # spaces beside other white space are no boundaries
            cut = [self._BOUNDARY.split(t) for t in texts.filter(pa.array(wrong)).to_pylist()]
            again, _ = self._encode_cut(pa.array(cut, pa.list_(pa.large_string())))
            for i, data in zip(np.flatnonzero(wrong), again):
                found[i] = data
        return found


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
    keep_order: bool = False,
) -> None:
    """Encode every text, followed by end_id, and write the ids to path.

    Documents are written in ascending order of their id, rows without an id
    first and rows that repeat an id in the order of a hash of their text. Each
    output file covers a range of ids, numbered in ``part``. With keep_order they
    stay as they lie in the partitions of docs, and none is moved: for documents
    that have been shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    id_type = rows.schema["id"].dataType
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(definition.value), TaskContext.get().partitionId(), 0
        ids, texts, total = [], [], 0
        types = None

        def segment() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(texts), dtype="<u4")
            words, escaped, first = pack_ids(data)
            return pa.RecordBatch.from_pydict({
                "part": [part], "start": [start], "n_ids": [total],
                "doc_ids": pa.array([ids], type=pa.list_(types)), "n_tokens": [[len(t) // 4 for t in texts]],
                "block_starts": [first.tolist()], "words": [words.astype("<u8").tobytes()], "escaped": [escaped.astype("<u8").tobytes()],
            })

        for batch in batches:
            types = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, data in zip(some.column(0).to_pylist(), encoder.encode(some.column(1))):
                    ids.append(doc_id)
                    texts.append(data + end)
                    total += len(texts[-1]) // 4
                    if total >= SEGMENT_IDS:
                        yield segment()
                        start, ids, texts, total = start + total, [], [], 0
        if ids:
            yield segment()
        pa.default_memory_pool().release_unused()  # the worker goes on with other tasks

    ordered = rows if keep_order else rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    schema = f"part long, start long, n_ids long, doc_ids array<{id_type.simpleString()}>, n_tokens array<long>, block_starts array<long>, words binary, escaped binary"
    ordered.select("id", "text").mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) per document of the files at path: start
    counts the ids of all documents before it, ids is an array of integers."""
    return _decoded(spark, path, id_col, "ids array<long>", lambda ids: ids.tolist())


def read_token_digests(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """As read_token_files, with the CRC-32 of each document's ids as
    little-endian 32-bit integers in place of the ids."""
    return _decoded(spark, path, id_col, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _decoded(spark: SparkSession, path: str, id_col: str, column: str, value) -> DataFrame:
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    id_type = files.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, n_ids, doc_ids, n_tokens, words, escaped = (column[i] for column in batch.columns)
                ids = unpack_ids(*(np.frombuffer(x.as_py(), dtype="<u8") for x in (words, escaped)), n_ids.as_py())
                ends = np.cumsum(n_tokens.as_py())
                starts = ends - n_tokens.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int64()), doc_ids.values, pa.array(starts + start.as_py()),
                     pa.array(ends - starts), pa.array([value(ids[a:b]) for a, b in zip(starts, ends)])],
                    names=["part", id_col, "start", "n_tokens", column.split()[0]],
                )

    docs = files.select("part", "start", "n_ids", "doc_ids", "n_tokens", "words", "escaped").mapInArrow(
        decode, f"part long, `{id_col}` {id_type.simpleString()}, start long, n_tokens long, {column}"
    )
    return docs.join(parts, "part").select(id_col, (F.col("start") + F.col("base")).alias("start"), "n_tokens", column.split()[0])


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what they hold."""
    return store_tokens(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), tokenizer_file)


def store_tokens(docs: DataFrame, tokenizer_file: str | None = None, keep_order: bool = False) -> DataFrame:
    """Write the token files of docs to a new folder under the shared
    checkpoint folder and return (doc_id, start, n_tokens, ids_crc32) as read
    back from them. The tokenizer is TOKENIZER in the folder that the
    environment variable TOKENIZER_DIR names, unless a file is given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = new_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_file, path, keep_order=keep_order)
    return read_token_digests(docs.sparkSession, path)
