"""Mixing of sources to target weights by exact block quotas.

A source's documents lie in blocks of similar size, chosen by a hash. The mix
takes whole passes over a source and then a part of one more: its first blocks
and, in the last of them, documents up to the quota. A splitting tree deals the
taken blocks to output shards: at each node a random half of all blocks left
goes to either side, so each source's count there is multivariate
hypergeometric and every block is used exactly once. Inside a shard, rows are
shuffled by a hash. All of it is DataFrame operations; rows with text never
meet by source, only small tables of sources and blocks do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.joins import small_side
from panelwise.session import materialize

#: What separates words.
GAP = r"[\x20\x09-\x0D]+"
#: Blocks (with up to a handful of shards each) that a join may broadcast.
MOST_BROADCAST_BLOCKS = 200_000
#: Hashes are cut into two to this power ranges.
HASH_RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Words to take from each source: ``source_no``, ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Weights repeat over the sources by
    code point, null last. Targets share the sum of all sizes; one that would
    pass ``most_repeats`` times its source's size stops there, and the rest is
    shared by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    sources = (sources.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * most_repeats))
    # With the sources in the order in which they fill up, the common factor is the largest of
    # (what is left when all before are full) / (weights from here on).
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everything) - before
    factor = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("factor", factor)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("factor").over(everything) * F.col("weight")))
            .select("source_no", "source", "source_size", "target"))


@dataclass(frozen=True)
class Mix:
    """What a mix takes: ``sizes`` (a row per document with its words), ``sources`` with their
    targets, and ``takes``, the shards that take each block and up to which place in it."""

    sizes: DataFrame
    sources: DataFrame
    takes: DataFrame
    block_words: int
    seed: int

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add source, block and place in the block to rows that have ``doc_id`` and ``source``."""
        blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / self.block_words))
        return (rows.withColumnRenamed("source", "name")
                .join(small_side(self.sources), F.col("name").eqNullSafe(F.col("source"))).drop("name")
                .withColumn("block", F.pmod(F.xxhash64(F.lit(self.seed), "doc_id"), blocks))
                .withColumn("place", F.xxhash64(F.lit(self.seed + 1), "doc_id")))


def n_words(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for a null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3,
             block_words: int = 1 << 18, shard_blocks: int = 16, seed: int = 0) -> Mix:
    """Decide how often each document of ``docs`` is taken, and by which output shards.

    The same rows and seed give the same mix. Rows with one id and source are taken together.
    """
    sizes = materialize(docs.select("doc_id", "source", n_words("text").alias("size")), "mix-sizes")
    sources = materialize(source_targets(sizes, weights, most_repeats), "mix-sources")
    named = Mix(sizes, sources, sources, block_words, seed).placed(sizes)

    # Full passes, and the blocks and the part of a block that the last pass takes.
    passes = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    sums = (named.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("passes", passes).withColumn("quota", F.col("target") - F.col("passes") * F.col("source_size")))
    ordered = Window.partitionBy("source_no").orderBy("block")
    sums = materialize(
        sums.withColumn("before", F.sum("words").over(ordered) - F.col("words"))
        .withColumn("part", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(
            F.col("words") > 0, (F.col("quota") - F.col("before")) / F.col("words")).otherwise(0.0)))), "mix-blocks")
    cut_blocks = sums.where("part > 0 and part < 1").select(
        "source_no", "block", (F.col("part") * F.col("words")).alias("room"))
    inside = Window.partitionBy("source_no", "block").orderBy("place", "doc_id")
    last = (named.join(small_side(cut_blocks), ["source_no", "block"])
            .withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
            .where("middle <= room").groupBy("source_no", "block").agg(F.max("place").alias("last_place")))

    taken = (sums.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
             .where("pass < passes or part > 0").join(last, ["source_no", "block"], "left")
             .withColumn("upto", F.when((F.col("pass") < F.col("passes")) | (F.col("part") == 1), F.lit((1 << 63) - 1))
                         .otherwise(F.coalesce("last_place", F.lit(-(1 << 63)))))
             .select("source_no", "block", "pass", "upto"))
    takes = (deal_to_shards(materialize(taken, "mix-taken"), shard_blocks, seed)
             .groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "upto", "shard"))).alias("takes")))
    return Mix(sizes, sources, materialize(takes, "mix-takes"), block_words, seed)


def deal_to_shards(blocks: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Deal each row of ``blocks`` to a ``shard`` by a splitting tree.

    The table has a row per taken block, about ``shard_blocks`` of which make a
    shard. Each level halves every node at random without replacement: its left
    half are the blocks with the smallest hashes. How many of them lie in each
    range of hashes follows from counts, so only blocks of one range are sorted
    together, however many a node has.
    """
    levels = max(0, (blocks.count() // shard_blocks).bit_length() - 1)
    dealt = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        draw = F.xxhash64(F.lit(seed + level), "source_no", "block", "pass")
        drawn = dealt.withColumn("draw", draw).withColumn("range", F.shiftright("draw", 64 - HASH_RANGE_BITS))
        node = Window.partitionBy("shard")
        upto = F.sum("count").over(node.orderBy("range"))
        counts = drawn.groupBy("shard", "range").count().select(
            "shard", "range", (F.floor(F.sum("count").over(node) / 2) - upto + F.col("count")).alias("to_left"))
        place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("draw", "source_no", "block", "pass"))
        right = F.when(F.col("place") > F.col("to_left"), 1).otherwise(0)
        dealt = materialize(drawn.withColumn("place", place).join(counts, ["shard", "range"]).select(
            *blocks.columns, (F.col("shard") * 2 + right).alias("shard")), "mix-level")
    return dealt


def mixed_documents(docs: DataFrame, mix: Mix | None = None, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it, shard by
    shard and shuffled inside each shard. Repeated rows are taken like any others."""
    mix = mix or plan_mix(docs, **options)
    rows = mix.placed(docs.select("doc_id", "source", F.struct("*").alias("row")))
    shards = F.expr("transform(filter(takes, t -> place <= t.upto), t -> t.shard)")
    return (rows.join(small_side(mix.takes, MOST_BROADCAST_BLOCKS), ["source_no", "block"])
            .select("doc_id", "row", F.posexplode(shards).alias("copy", "shard")).repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(mix.seed), "doc_id", "copy")).select("row.*"))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document its mix holds, counted in the mixed texts.

    Returns per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken``.
    """
    mix = plan_mix(docs, **options)
    drawn = mixed_documents(docs, mix).groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(
        F.sum(n_words("text")).alias("drawn"))
    own = F.sum("size").over(Window.partitionBy("doc_id", "source"))  # rows that share an id share its words
    return (mix.placed(mix.sizes).withColumn("own", own)
            .join(drawn, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("own") > 0, F.expr("coalesce(drawn, 0L) * size div own")).otherwise(F.lit(0).cast("long")).alias("taken")))
