"""Mixes sources to target weights over a fixed number of output shards.

Each source's documents are put in a random but repeatable order, read as one
stream of words that starts again when it ends, and cut into blocks of equal
length. A source draws as many blocks as its target needs. How many of them
each shard gets is decided exactly by a splitting tree: every node deals its
blocks to two halves as drawing without replacement would (a multivariate
hypergeometric split). Shards then take disjoint runs of blocks and shuffle
them locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table, unused

#: The order of a source is first cut into this many parts, so that no task sorts a whole source.
PARTS = 4096


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards x sources) block counts whose columns add up to quotas and whose rows are even.

    Recursively deals the blocks to two halves of the shards, in proportion to
    their number.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def target_words(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Splits `total` words by weight; no source gets more than most_repeats times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources and total > 0:
        weight = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if total * weights[i] >= most_repeats * sizes[i] * weight}
        if not full:
            for i in open_sources:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = most_repeats * sizes[i]
            total -= targets[i]
        open_sources -= full
    return targets


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             most_repeats: int = 2, shards: int = 16, block_words: int = 50_000, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, draws) of every document; size counts words.

    Sources in code point order, null last, take the weights in turn. Together
    they get `share` times the words of all documents; a source stops at
    most_repeats times its own words. draws lists the shard and the sorting
    key (place) of each time the document is drawn, at most most_repeats. A
    document is drawn when most of it lies before the target, so a source
    misses its target by at most half a document. Null and empty texts have no
    words and are never drawn. Rows that repeat an id count as one document of
    the smallest source and are drawn together. The table of sources, one row
    each, is read on the driver; documents are not.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    slim = staged(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                    F.coalesce(words, F.lit(0)).cast("bigint").alias("size"))
        .groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        .withColumn("dice", F.xxhash64(F.lit(seed), F.col("id").cast("string")))
        .withColumn("part", F.pmod("dice", F.lit(PARTS)).cast("int")), "mix-sizes")

    parts = slim.groupBy("source", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("at"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    sources = slim.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources.sort(key=lambda row: (row[0] is None, (row[0] or "").encode("utf-32-be")))
    sizes = [row[1] for row in sources]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                           share * sum(sizes), most_repeats)
    quotas = np.ceil(np.array(targets) / block_words).astype(np.int64)
    ends = split_quotas(quotas, shards, np.random.default_rng(seed)).cumsum(axis=0)
    plan = spark.createDataFrame(
        [(row[0], row[1], float(target), ends[:, i].tolist())
         for i, (row, target) in enumerate(zip(sources, targets))],
        "owner string, source_size bigint, target double, shard_ends array<bigint>")

    order = Window.partitionBy("source", "part").orderBy("dice", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (slim.withColumn("end", F.sum("size").over(order))
              .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
              .join(plan, F.col("source").eqNullSafe(F.col("owner")))
              .withColumn("start", F.col("part_start") + F.col("end") - F.col("size")))
    draws = F.expr(f"""transform(
        filter(sequence(0, {most_repeats - 1}),
               c -> size > 0 and start + c * source_size + size / 2 <= target),
        c -> named_struct(
            'shard', size(filter(shard_ends, e -> e <= (start + c * source_size) div {block_words})),
            'place', xxhash64({seed}, dice, c)))""")
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", draws.alias("draws"))


def mix_sources(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed documents with all their columns, shard by shard, shuffled within each.

    A document stands in the result once for every time it is drawn. Options
    and special cases are those of plan_mix.
    """
    drawn_id, draw = unused(docs, "mix_id", "mix_draw")
    plan = plan_mix(docs, shards=shards, id_col=id_col, **options).select(
        F.col(id_col).alias(drawn_id), F.explode("draws").alias(draw))
    return (docs.join(plan, F.col(id_col).eqNullSafe(F.col(drawn_id)))
            .repartitionByRange(draw).sortWithinPartitions(draw).select(docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of the data folder the mix takes."""
    plan = plan_mix(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("draws")).alias("taken"), "draws")
