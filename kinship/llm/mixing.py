"""Mixing sources to target weights, with repeats up to a limit.

Sizes are words.  Each source gets a target: its weight's share of the total,
but never more than ``max_repeats`` times its own size; what exceeds that goes
to the other sources by weight.  Every source is cut into blocks of documents
by hash.  A target of 2.3 times the size takes all blocks twice and three
tenths of them a third time.

The blocks drawn are dealt to output shards by a splitting tree: a node holds
the number of blocks of each source for a run of shards and hands a
multivariate-hypergeometric part of them to each half, so that every shard has
its exact number of blocks and a fair random mix of sources.  The tree sees
one number per source, or per group of sources if there are very many, whose
blocks are shuffled together; documents find their shards through their block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.ids import assign_ids
from kinship.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_BLOCKS = 256
_GROUPS = 4096
_MOST_DRAWN = 10 ** 9  # numpy draws from fewer; of more, equal parts go to all shards first


def level(totals: Sequence[tuple[int, int]], weights: Sequence[float], max_repeats: float,
          full_at: Callable[[float], list[tuple[int, int]]]) -> float:
    """The target per unit of weight of the sources that stay below their limit.

    ``totals`` has the number and total size of the sources of each weight, and
    ``full_at`` gives the same for those that a level puts above their limit.
    """
    at, full = 0.0, [(0, 0)] * len(weights)
    while True:
        open_ = sum(w * (n - m) for w, (n, _), (m, _) in zip(weights, totals, full))
        if open_ > 0:
            at = max(at, (sum(size for _, size in totals) - max_repeats * sum(size for _, size in full)) / open_)
        found = full_at(at)
        if found == full:
            return at
        full = found


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Shares of the total size by weight, none above ``max_repeats`` times the
    source's size, the excess shared again by weight among the others."""
    at = level([(1, size) for size in sizes], weights, max_repeats, lambda at: [
        (1, size) if w * at > max_repeats * size else (0, 0) for w, size in zip(weights, sizes)])
    return [float(min(w * at, max_repeats * size)) for w, size in zip(weights, sizes)]


def planned(totals: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``totals`` (source, source_size) with each source's ``target``, as
    ``targets`` has it, and its ``group``."""
    turn = F.pmod(F.col("number"), F.lit(len(weights))).cast("int")
    numbered = cut_lineage(assign_ids(totals, [F.col("source").isNull(), "source"], base=-1, id_col="number")
                           .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
                           .withColumn("turn", turn), "source-totals")
    limit = F.lit(float(max_repeats)) * F.col("source_size")

    def sums(rows: DataFrame) -> list[tuple[int, int]]:
        found = {r["turn"]: (r["n"], r["size"]) for r in rows.groupBy("turn").agg(
            F.count(F.lit(1)).alias("n"), F.sum("source_size").alias("size")).collect()}
        return [found.get(i, (0, 0)) for i in range(len(weights))]

    at = level(sums(numbered), weights, max_repeats, lambda at: sums(numbered.where(F.col("weight") * at > limit)))
    return numbered.select("source", "source_size", F.least(F.col("weight") * at, limit).alias("target"),
                           F.pmod("number", F.lit(_GROUPS)).cast("int").alias("group"))


def split_quotas(blocks: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, shaped (shards, sources)."""
    blocks = np.asarray(blocks, np.int64)
    if shards == 1:
        return blocks[None]
    if blocks.sum() >= _MOST_DRAWN:
        return blocks // shards + split_quotas(blocks % shards, shards, rng)
    half = shards // 2
    left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(blocks - left, shards - half, rng)])


def _block(id_: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(id_.cast("string"), F.lit(seed)), F.lit(_BLOCKS)).cast("int")


def draw(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, shards: int = 16,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, shards): one row per document.

    ``shards`` lists the output shards of the document's copies and is empty
    when the mix leaves it out.  Sources in code point order, null last, take
    the ``weights`` in turn, again and again.  Null texts have size zero.  Rows
    with equal ids are drawn together.  The same table, whatever its order or
    partitions, gives the same mix.
    """
    spark = docs.sparkSession
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), _block(F.col(id_col), seed).alias("block"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes")
    blocks = cut_lineage(sizes.groupBy("source", "block").agg(F.sum("size").alias("size")), "source-blocks")
    plan = planned(blocks.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)

    # Of the last, partial pass over a source: go from large blocks to small ones and take a block whenever
    # the words taken have fallen behind the target's share, so that the small blocks even out the rest.
    rank = F.floor(F.log2(F.col("size") + 1)).cast("int")
    ordered = F.sort_array(F.collect_list(F.struct((-rank).alias("rank"), F.xxhash64("block", F.lit(seed)).alias("at"),
                                                   "block", "size")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.struct(F.lit(0.0).alias("seen"), F.lit(0.0).alias("taken"), F.array().cast("array<int>").alias("chosen"))

    def step(state: Column, block: Column) -> Column:
        seen = state["seen"] + block["size"]
        takes = state["taken"] + block["size"] / 2.0 <= seen * F.col("part")
        return F.struct(seen.alias("seen"), (state["taken"] + F.when(takes, block["size"]).otherwise(0)).alias("taken"),
                        F.when(takes & (F.col("part") > 0), F.concat(state["chosen"], F.array(block["block"])))
                        .otherwise(state["chosen"]).alias("chosen"))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    chosen = blocks.groupBy("source").agg(ordered.alias("all"))
    chosen = (chosen.join(plan, same(chosen, plan)).drop(plan["source"])
              .withColumn("passes", F.floor(ratio + 1e-9).cast("int"))
              .withColumn("part", F.greatest(ratio - F.col("passes"), F.lit(0.0)))
              .withColumn("extra", F.aggregate("all", start, step)["chosen"]))
    draws = cut_lineage(
        chosen.select("source", "group", "source_size", "target", F.explode("all.block").alias("block"), "passes", "extra")
        .withColumn("copies", F.col("passes") + F.array_contains("extra", F.col("block")).cast("int"))
        .select("source", "group", "source_size", "target", "block", "copies"), "block-copies")

    counts = sorted((r["group"], r["n"]) for r in draws.groupBy("group").agg(F.sum("copies").alias("n")).collect())
    quotas = split_quotas([n for _, n in counts], shards, np.random.default_rng(seed)) if counts else []
    stops = spark.createDataFrame(
        [(group, [int(x) for x in np.cumsum(column)]) for (group, _), column in zip(counts, np.transpose(quotas))],
        "group int, stops array<long>")
    permuted = Window.partitionBy("group").orderBy(
        F.col("copy").isNull(), F.xxhash64("source", "block", "copy", F.lit(seed)), "source", "block", "copy")
    taken = (draws.withColumn("copy", F.explode_outer(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))))
             .withColumn("place", F.row_number().over(permuted) - 1))
    shard = F.when(F.col("copy").isNotNull(), F.size(F.filter("stops", lambda stop: stop <= F.col("place"))))
    by_block = cut_lineage(
        taken.join(stops, "group").withColumn("shard", shard)
        .groupBy("source", "block", "source_size", "target")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards")), "block-shards")
    return sizes.join(by_block, same(sizes, by_block) & (sizes["block"] == by_block["block"])).select(
        "id", sizes["source"], "size", "source_size", "target", "shards")


def mixed(docs: DataFrame, draws: DataFrame, id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy, shard after
    shard in shuffled order within each."""
    # Rows with equal ids have equal draws, and one of them is enough to look up.
    copies = draws.where(F.size("shards") > 0).groupBy("id").agg(F.first("shards").alias("shards"))
    left = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    drawn = (left.join(copies, left["row_id"].eqNullSafe(copies["id"]))
             .select("row", "row_id", F.posexplode("shards").alias("copy", "shard")))
    place = F.xxhash64("row_id", "copy", F.lit(seed))
    return (drawn.withColumn("place", place).repartitionByRange("shard", "place")
            .sortWithinPartitions("shard", "place").select("row.*"))
