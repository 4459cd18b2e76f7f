"""Count the tokens of texts once for each distinct content.

Counts are kept in a cache, a table that grows with every run. A text is looked up by the
digest of its content and that of the tokenizer: the library, its version and the vocabulary
file. Only contents that the cache lacks are encoded, each of them once, and their counts are
appended. The cache holds no text, and a count that a stopped run has appended stays right.

Content is normalised only where every tokenizer gives the same count: a null text counts as
an empty one. Copies of a text, however many, cost one look-up each.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import storage
from gridmart.sources.warehouse import Warehouse, checkpoint_root

TOKENIZER = "byte_bpe_50k.json"
CACHE_FOLDER = "token-counts"
MAX_TOKENS = 512
# Characters that the tokenizer gets at a time; a longer text goes alone.
CHARS_AT_ONCE = 1 << 19


def tokenizer_digest(name: str, definition: bytes) -> str:
    """Names the counts of a vocabulary file as its library and version give them."""
    library = _library(name)
    return hashlib.sha256(f"{library} {version(library)} ".encode() + definition).hexdigest()


def _library(name: str) -> str:
    return "sentencepiece" if name.endswith(".model") else "tokenizers"


@functools.lru_cache(maxsize=2)
def token_counter(name: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, without tokens for begin and end."""
    if _library(name) == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """texts in order, in groups of about CHARS_AT_ONCE bytes."""
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + CHARS_AT_ONCE, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def encode_counts(texts: DataFrame, name: str, definition: bytes) -> DataFrame:
    """(digest, n_tokens) of the rows (digest, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(name, shared.value)
        for batch in batches:
            counts = [n for group in _groups(batch.column("text")) for n in counter(group.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def with_token_counts(docs: DataFrame, tokenizer_file: str, cache: str, text_col: str = "text", id_col: str = "doc_id",
                      into: str = "n_tokens") -> DataFrame:
    """Add column ``into``, the number of tokens of each text, replacing one of that name.

    cache is the folder of stored counts, made if there is none. Every row of docs is kept, with
    repeated ones; ids may be null or repeated. tokenizer_file is a .json file of the tokenizers
    library or a .model file of sentencepiece.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    name = os.path.basename(tokenizer_file)
    counts, stored = Warehouse(docs.sparkSession, cache), tokenizer_digest(name, definition)
    if not counts.exists(stored):
        counts.append(docs.sparkSession.createDataFrame([], "digest binary, n_tokens long"), stored)
    # Runs that end at the same time may both have appended a content.
    known = lambda: counts.read(stored).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for all that share a content, so only its text is encoded.
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(content_digest(F.col(text_col)).alias("digest"), F.xxhash64(id_col).alias("row"), text.alias("text"))
    missing = texts.groupBy("digest").agg(F.min("row").alias("row")).join(known(), "digest", "left_anti")
    missing = storage.stored(missing, "contents-to-count")  # no text moves where few are new
    counts.append(encode_counts(texts.join(missing, ["digest", "row"], "left_semi"), name, definition), stored)

    digest = storage.unused_name(docs, "digest")
    found = known().select(F.col("digest").alias(digest), F.col("n_tokens").alias(into))
    return docs.drop(into).withColumn(digest, content_digest(F.col(text_col))).join(found, digest, "left").drop(digest)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, cache: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of all documents, over_limit telling texts of
    more than MAX_TOKENS tokens. The cache is a folder that all runs share, unless one is given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file, cache or f"{checkpoint_root(spark)}/{CACHE_FOLDER}")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
