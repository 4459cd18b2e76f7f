"""Mix documents of several sources to target weights.

Every source gets a target of words. Its documents are dealt into blocks by a
hash, and a quota says how many blocks the mix draws, whole passes over the
source first and then part of one more. The quotas are split among the output
shards by a tree: at each node a random half of the blocks goes left, so the
counts of the sources follow a multivariate hypergeometric distribution and
every quota is met exactly. A shard's share of a source is a run of blocks that
no other shard has, and its documents are shuffled within the shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.storage import stored
from gridmart.sources.sizing import broadcast_if_bounded

# Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# A block has about this many words, more if there would be over MAX_BLOCKS.
BLOCK_WORDS = 1 << 16
MAX_BLOCKS = 1_000_000
SHARD_BLOCKS = 64
SEED = 7

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to sizes, a row of ``source`` and ``source_size`` for each source.

    Sources weigh as in weights, repeating, in order of their name with null
    last, and share the total of all sizes. No target exceeds max_repeats times
    its source's size; the excess goes to the others by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.lit(max_repeats) * F.col("source_size"))
    # Sources reach their limit in order of most / weight. Level is the words
    # per weight left for a source and those after it, once all before it have
    # reached theirs. The first source below its limit sets everyone's level.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("most").over(before), F.lit(0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
    rows = rows.withColumn("place", F.row_number().over(by_limit))
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    level = F.min(below).over(everything)["level"]
    return rows.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight"))).drop("weight", "most", "level", "place")


def _split(counts: Column, go_left: Column, node: Column) -> Column:
    """How many blocks of each source go left when go_left of all do.

    Blocks are drawn one by one without replacement. Each goes left with the
    probability places left / blocks left.
    """
    draw = lambda left: F.pmod(F.xxhash64(F.lit(SEED), node, left), F.lit(1 << 52)) / float(1 << 52)
    count = lambda x: F.when(x > 0, F.sequence(F.lit(1).cast("long"), x)).otherwise(F.array().cast("array<long>"))

    def one_block(state: Column, _: Column) -> Column:
        goes = F.when(draw(state["left"]) * state["left"] < state["places"], 1).otherwise(0).cast("long")
        return F.struct((state["places"] - goes).alias("places"), (state["left"] - 1).alias("left"), (state["taken"] + goes).alias("taken"))

    def one_source(state: Column, n: Column) -> Column:
        begin = F.struct(state["places"].alias("places"), state["left"].alias("left"), F.lit(0).cast("long").alias("taken"))
        end = F.aggregate(count(n), begin, one_block)
        return F.aggregate(
            F.array(end),
            state,
            lambda s, e: F.struct(e["places"].alias("places"), e["left"].alias("left"), F.concat(s["taken"], F.array(e["taken"])).alias("taken")),
        )

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)
    begin = F.struct(go_left.cast("long").alias("places"), total.alias("left"), F.array().cast("array<long>").alias("taken"))
    return F.aggregate(counts, begin, one_source)["taken"]


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """(shard, source_no, blocks) from (source_no, quota), source_no counting
    from 0: each quota divided exactly, each shard as full as any other within
    one block."""
    listed = F.transform(F.array_sort(F.collect_list(F.struct("source_no", "quota"))), lambda x: x["quota"])
    nodes = quotas.agg(listed.alias("counts"), F.coalesce(F.sum("quota"), F.lit(0)).alias("total"))
    nodes = nodes.select("total", F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), "counts")
    places = lambda shard: F.floor(F.col("total") * shard / F.lit(shards))
    for depth in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        left = _split(F.col("counts"), places(middle) - places(F.col("low")), F.struct(F.lit(depth), F.col("low")))
        nodes = nodes.withColumn("middle", middle).withColumn("left", left)
        nodes = nodes.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
        is_left = F.col("side") == 0
        nodes = nodes.select(
            "total",
            F.when(is_left, F.col("low")).otherwise(F.col("middle")).alias("low"),
            F.when(is_left, F.col("middle")).otherwise(F.col("high")).alias("high"),
            F.when(is_left, F.col("left")).otherwise(F.zip_with("counts", "left", lambda a, b: a - b)).alias("counts"),
        ).where("low < high")
    return nodes.select(F.col("low").alias("shard"), F.posexplode("counts").alias("source_no", "blocks"))


@dataclass(frozen=True)
class Mix:
    """What to draw. sources: source, source_size, target and n_blocks; draws:
    the shards to which each block of a source goes, whole or in ``part``;
    picks: the documents that the parts take."""

    sources: DataFrame
    draws: DataFrame
    picks: DataFrame
    shards: int


def _key(id_col: str) -> Column:
    return F.xxhash64(F.lit(SEED), F.col(id_col))


def plan_mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source") -> Mix:
    """Decide which documents the mix of docs takes, how often and for which shard."""
    sized = stored(docs.select(F.col(source_col).cast("string").alias("source"), _key(id_col).alias("key"), size.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = totals.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(BLOCK_WORDS, math.ceil(words / MAX_BLOCKS))
    targets = source_targets(totals).withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(targets.withColumn("source_no", number).withColumn("passes", passes), "mix-sources")
    rest = F.col("target") - F.col("passes") * F.col("source_size")

    placed = sized.join(broadcast_if_bounded(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "source_no", "key", "size", rest.alias("rest"), F.pmod("key", F.col("n_blocks")).alias("block")
    )
    blocks = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("source_no").orderBy("block"))
    # The last pass takes whole blocks while they fit and part of the next one.
    blocks = blocks.withColumn("room", F.col("rest") - (so_far - F.col("words"))).where("room > 0")
    last = stored(blocks.select("source_no", "block", "room", (F.col("words") > F.col("room")).alias("part")), "mix-last-pass")

    parts = placed.where("size > 0").join(broadcast_if_bounded(last.where("part")), ["source_no", "block"])
    together = parts.groupBy("source_no", "room", "key").agg(F.sum("size").alias("size"))
    listed = together.groupBy("source_no", "room").agg(F.array_sort(F.collect_list(F.struct("key", "size"))).alias("docs"))

    def take(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["room"]
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["keys"], F.array(doc["key"]))).otherwise(state["keys"]).alias("keys"),
        )

    begin = F.struct(F.col("room").cast("double").alias("room"), F.array().cast("array<long>").alias("keys"))
    picks = stored(listed.select("source_no", F.explode(F.aggregate("docs", begin, take)["keys"]).alias("key")), "mix-picks")

    quotas = sources.join(last.groupBy("source_no").count(), "source_no", "left").select(
        "source_no", "n_blocks", (F.col("passes") * F.col("n_blocks") + F.coalesce("count", F.lit(0))).alias("quota")
    )
    drawn = quotas.agg(F.sum("quota")).first()[0] or 0
    shards = max(1, math.ceil(drawn / SHARD_BLOCKS))
    shares = split_quotas(quotas.select("source_no", "quota"), shards).where("blocks > 0")
    shares = shares.withColumn("end", F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard")))
    runs = shares.select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("draw"))
    turns = runs.join(quotas, "source_no").select(
        "source_no", "shard", F.floor(F.col("draw") / F.col("n_blocks")).alias("pass"), F.pmod("draw", F.col("n_blocks")).alias("turn")
    )
    # The last pass draws the blocks in last, in their order; others draw all.
    order = Window.partitionBy("source_no").orderBy("block")
    final = last.withColumn("turn", F.row_number().over(order) - 1).join(sources.select("source_no", F.col("passes").alias("pass")), "source_no")
    turns = turns.join(final, ["source_no", "pass", "turn"], "left")
    draws = turns.groupBy("source_no", F.coalesce("block", "turn").alias("block")).agg(
        F.collect_list(F.struct("pass", "shard", F.coalesce("part", F.lit(False)).alias("part"))).alias("draws")
    )
    return Mix(sources, stored(draws, "mix-draws"), picks, shards)


def place_documents(docs: DataFrame, mix: Mix, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``mix_size`` and ``mix_target`` of the document's source and
    ``mix_shards``, the pass and shard of each time the mix takes the document."""
    names = {"source_no": "mix_source_no", "key": "mix_key", "block": "mix_block", "draws": "mix_draws"}
    sources = mix.sources.select(
        F.col("source").alias("mix_source"), F.col("source_no").alias("mix_source_no"), "n_blocks",
        F.col("source_size").alias("mix_size"), F.col("target").alias("mix_target"),
    ).withColumnRenamed("n_blocks", "mix_blocks")
    rows = docs.join(broadcast_if_bounded(sources), docs[source_col].cast("string").eqNullSafe(sources["mix_source"]), "left")
    rows = rows.withColumn("mix_key", _key(id_col)).withColumn("mix_block", F.pmod("mix_key", F.col("mix_blocks")))
    rows = rows.join(broadcast_if_bounded(mix.draws.withColumnsRenamed(names)), ["mix_source_no", "mix_block"], "left")
    picks = mix.picks.withColumnsRenamed(names).withColumn("mix_picked", F.lit(True))
    rows = rows.join(broadcast_if_bounded(picks), ["mix_source_no", "mix_key"], "left")
    taken = F.filter("mix_draws", lambda d: ~d["part"] | F.col("mix_picked").isNotNull())
    shards = F.coalesce(F.transform(taken, lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard"))), F.array())
    return rows.select(*(docs[c] for c in docs.columns), "mix_size", "mix_target", shards.alias("mix_shards"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed documents: a row of docs for each time the mix takes it, shard
    by shard and in random order within a shard.

    Documents without a word have size 0 and aren't taken apart from whole
    blocks. Rows that repeat an id are taken together, and rows without a
    source make up a source of their own. An empty table stays empty.
    """
    mix = plan_mix(docs, word_count(F.col(text_col)), id_col, source_col)
    copies = place_documents(docs, mix, id_col, source_col).withColumn("mix_copy", F.explode("mix_shards"))
    rows = copies.repartition(F.col("mix_copy.shard"), F.pmod(_key(id_col), F.lit(SHARD_BLOCKS)))
    shuffled = rows.sortWithinPartitions("mix_copy.shard", F.xxhash64(F.lit(SEED), "mix_copy", id_col))
    return shuffled.select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all documents takes of each: taken counts its words as
    often as it is drawn."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    docs = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    placed = place_documents(docs, plan_mix(docs, F.col("size")))
    return placed.select(
        "doc_id", "size", F.col("mix_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.size("mix_shards")).alias("taken"),
    )
