"""Mix sources to target weights and deal the mix out to shards.

Every source gets a share of all words by its weight, at most ``most_passes``
times its own size; what a source can't take goes to the others by weight.
A source's documents are laid end to end in random order and read, if need be
again from the start, up to its target.  That stretch is cut into blocks.

A splitting tree deals the blocks to shards: each node draws half of its
blocks without replacement for its left half of the shards, so the numbers of
blocks per source follow the multivariate hypergeometric distribution and add
up exactly.  Each shard then draws its number of blocks from the source's
randomly permuted ones, and its documents are shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscore.llm.common import let, table

#: Random order is cut into this many stretches per source, so that no task holds a whole source.
STRETCHES = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """Targets for ``sizes(source, source_size)``; weights go by source name, NULL last."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    ranked = (sizes.withColumn("weight", F.get(cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
              .withColumn("cap", F.col("source_size") * float(most_passes)))
    soonest_full = (Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
                    .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(soonest_full), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(soonest_full), F.lit(0))
    # Words per weight rise while sources fill up and fall afterwards: the highest level is the fair one.
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def deal_blocks(targets: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """``targets`` with ``block_words`` and, for each block of the source, its shard.

    The rows of the tree are blocks; their number is set by the parameters
    and the number of sources, not by the amount of text.
    """
    total = F.sum("target").over(Window.partitionBy())
    sized = targets.withColumn("block_words", F.greatest(F.ceil(total / (shards * blocks_per_shard)), F.lit(1)))
    blocks = sized.filter("target >= 0.5").select(
        "source", F.explode(F.sequence(F.lit(0), F.floor((F.round("target") - 1) / F.col("block_words")).cast("int"))).alias("block"),
        F.lit(0).alias("node"), F.lit(shards).alias("width"))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("node")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), "source", "block"))
        half = F.ceil(F.col("width") / 2).cast("int")
        goes_left = (F.col("width") == 1) | (drawn <= F.round(F.count("*").over(node) * half / F.col("width")))
        blocks = blocks.select("source", "block", goes_left.alias("left"), "node", "width", half.alias("half")).select(
            "source", "block", F.when(F.col("left"), F.col("node")).otherwise(F.col("node") + F.col("half")).alias("node"),
            F.when(F.col("left"), F.col("half")).otherwise(F.col("width") - F.col("half")).alias("width"))
    quotas = (blocks.groupBy("source", "node").count().groupBy("source")
              .agg(F.array_sort(F.collect_list(F.struct("node", "count"))).alias("quotas")))
    runs = F.flatten(F.transform("quotas", lambda q: F.array_repeat(q["node"], q["count"].cast("int"))))
    permuted = F.array_sort(F.transform(runs, lambda node, i: F.struct(
        F.xxhash64(F.lit(seed), F.lit("block"), "source", i).alias("place"), node.alias("node"))))
    dealt = quotas.select(F.col("source").alias("of"), F.transform(permuted, lambda x: x["node"]).alias("shards"))
    return sized.join(dealt, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def with_draws(docs: DataFrame, text_col: str = "text", source_col: str = "source",
               weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, shards: int = 16,
               blocks_per_shard: int = 64, seed: int = 42) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target and the draws of each row.

    A draw is ``(copy, words, shard)``.  All draws take the whole document but
    the last one of a source, which is cut to fit the target.  Documents
    without words, NULL texts included, are never drawn.  NULL is a source of
    its own.  Rows that repeat a document are documents of their own.  Reruns
    over the same rows agree.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(whole.alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("place"))
    rows = rows.withColumn("stretch", F.pmod(F.shiftright("place", 40), F.lit(STRETCHES)))
    parts = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    plan = deal_blocks(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_passes),
                       shards, blocks_per_shard, seed)
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "words"))
    parts = parts.select(F.col("source").alias("of"), F.col("stretch").alias("part"), "before", "source_size", "target", "block_words", "shards")
    inside = (Window.partitionBy("source", "stretch").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (rows.withColumn("until", F.sum("size").over(inside))
              .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part"))))
    start = F.col("before") + F.col("until") - F.col("size")
    draws = F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda copy: let(
        start + copy * F.col("source_size"), lambda at: F.struct(
            copy.alias("copy"), F.greatest(F.least(F.round("target").cast("bigint") - at, F.col("size")), F.lit(0)).alias("words"),
            F.get("shards", F.floor(at / F.col("block_words")).cast("int")).alias("shard"))))
    return placed.select("row.*", F.struct("size", "source_size", "target", F.filter(draws, lambda d: d["words"] > 0)
                                           .alias("draws")).alias("mix"))


def mixed(docs: DataFrame, text_col: str = "text", source_col: str = "source", seed: int = 42, **options) -> DataFrame:
    """The mix itself: one row per drawn copy, ordered at random inside each shard.

    Has the columns of ``docs`` and ``mix_copy``, ``mix_words``, ``mix_shard``.
    """
    drawn = (with_draws(docs, text_col, source_col, seed=seed, **options)
             .select("*", F.explode("mix.draws").alias("_draw")))
    cut = F.when(F.col("_draw.words") < F.col("mix.size"), first_words(F.col(text_col), F.col("_draw.words"))).otherwise(F.col(text_col))
    return (drawn.withColumn(text_col, cut)
            .select(*docs.columns, F.col("_draw.copy").alias("mix_copy"), F.col("_draw.words").alias("mix_words"),
                    F.col("_draw.shard").alias("mix_shard"))
            .withColumn("_place", F.xxhash64(F.lit(seed), "mix_copy", *[c for c in docs.columns if c != text_col]))
            .repartitionByRange("mix_shard", "_place").sortWithinPartitions("mix_shard", "_place").drop("_place"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = F.aggregate("mix.draws", F.lit(0).cast("bigint"), lambda a, d: a + d["words"])
    return with_draws(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"),
                                   F.transform("mix.draws", lambda d: d["shard"]).alias("shards"))
