"""Mixing sources to target weights through a splitting tree of block quotas.

Each source's documents stand in a random order on a line as long as their
words; the mix takes the line from its start, and again from the start where
a source repeats, until the target is met.  The taken words are cut into
blocks.  A binary tree over the output shards splits the numbers of blocks:
at every node, each half gets its blocks as a random draw without
replacement from all sources at once (a multivariate hypergeometric
sample), so quotas stay exact.  Every source's blocks are then dealt to the
shards in a permuted order, each once, and every shard is shuffled by itself.
In a large corpus blocks are longer, and every leaf of the tree is several
shards, among which each source's blocks are divided evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.components import settle

#: Weights by position of a source in code-point order, null last; they repeat.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Leaves of the splitting tree, and the words of the mix from which on a leaf is more than one shard.
SHARDS = 64
SHARD_WORDS = 50_000_000
#: Words of a block; more where there would be more blocks than numpy draws from (a billion).
BLOCK_WORDS = 2048
_MAX_BLOCKS = 500_000_000
#: Buckets that split one source's line, so that no task orders a whole source.
_BUCKETS = 4096
_WORD = r"[^\\x20\\x09-\\x0D]+"


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (row) for each shard (column): exact sums, shards of equal size."""
    sizes = np.diff(np.arange(shards + 1) * int(blocks.sum()) // shards)
    random, quotas = np.random.default_rng(seed), np.zeros((len(blocks), shards), np.int64)

    def split(low: int, high: int, left: np.ndarray) -> None:
        if high - low == 1:
            quotas[:, low] = left
            return
        middle = (low + high) // 2
        first = random.multivariate_hypergeometric(left, int(sizes[low:middle].sum()), method="marginals")
        split(low, middle, first)
        split(middle, high, left - first)

    split(0, shards, blocks.astype(np.int64))
    return quotas


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Targets follow the weights and add up to all words; one stops at
    ``repeats`` times its source, and the excess is shared again by weight
    among the others until none is above.  The table has one short row per
    source and is worked on as a whole.
    """
    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [*batches]
        if not parts:
            return
        table = pd.concat(parts, ignore_index=True)
        table["last"] = table["source"].isna()
        key = table["source"].fillna("").map(lambda x: x.encode("utf-8"))  # the order of code points
        table = table.assign(key=key).sort_values(["last", "key"], ignore_index=True)
        size = table["source_size"].to_numpy(np.float64)
        weight = np.resize(np.array(weights, np.float64), len(table)) * (size > 0)
        target, free = np.zeros(len(table)), size > 0
        while free.any():
            rest = size.sum() - target[~free].sum()
            target[free] = rest * weight[free] / weight[free].sum()
            over = free & (target > repeats * size)
            if not over.any():
                break
            target[over] = repeats * size[over]
            free &= ~over
        yield table.assign(target=target)[["source", "source_size", "target"]]

    return sizes.coalesce(1).mapInPandas(share, "source string, source_size long, target double")


def _quota_table(targets: DataFrame, shards: int, block_words: int, seed: int,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each source: its blocks and their length, the leaves' cumulative quotas, shards a leaf, and what permutes blocks."""
    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [*batches]
        if not parts:
            return
        table = pd.concat(parts, ignore_index=True)
        words = np.round(table["target"])
        length = max(block_words, -int(-words.sum() // _MAX_BLOCKS))
        blocks = np.ceil(words / length).to_numpy(np.int64)
        ends = split_quotas(blocks, shards, seed).cumsum(axis=1)
        random = np.random.default_rng(seed + 1)
        steps = [next(x for x in iter(lambda: int(random.integers(1, max(2, n))), None) if gcd(x, max(1, n)) == 1)
                 for n in blocks.tolist()]
        yield table.assign(blocks=blocks, ends=list(ends), step=steps, shift=random.integers(0, 1 << 30, len(table)),
                           block_words=length, parts=max(1, -int(-words.sum() // (shards * shard_words))))

    return targets.coalesce(1).mapInPandas(
        quotas, "source string, source_size long, target double, blocks long, ends array<long>, step long, shift long, "
                "block_words long, parts long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS,
                shards: int = SHARDS, block_words: int = BLOCK_WORDS, seed: int = 11,
                shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs (doc_id, text, source)``, and every document with its source's target.

    The first table has one row per taken copy of a document: ``doc_id,
    copy`` (from 0), ``words`` taken (fewer than the document has only where
    its source's target is met inside it), ``shard`` and ``place``, its order
    within the shard.  The second has ``doc_id, size, source_size, target``
    for every row.  Reruns over the same rows agree.

    Null and empty texts have size 0 and are never taken; null sources are
    one source; rows of a source that repeat a doc_id, or have none, are taken
    as one document as long as all of them; other columns are ignored; an empty table gives empty
    results.
    """
    sized = settle(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               F.expr(f"cast(regexp_count(coalesce(text, ''), '{_WORD}') as long)").alias("size")))
    # Hot sources are summed in every task first; only one row per source meets in one place.
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(_quota_table(source_targets(sizes, weights, repeats), shards, block_words, seed, shard_words))

    line = (sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).where("size > 0")
            .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("bucket", F.pmod("order", F.lit(_BUCKETS))))
    starts = (line.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .selectExpr("source s", "bucket b", "sum(words) over (partition by source order by bucket) - words as base"))
    within = "sum(size) over (partition by source, bucket order by `order`, doc_id) - size"
    placed = (line.selectExpr("*", f"{within} as inside")
              .join(starts, F.expr("source <=> s and bucket = b"))
              .select("doc_id", "source", "size", "order", (F.col("base") + F.col("inside")).alias("start")))
    wanted = targets.withColumnRenamed("source", "t")
    copies = (placed.join(wanted, F.expr("source <=> t"))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("start", F.col("start") + F.col("copy") * F.col("source_size"))
              .withColumn("words", F.least(F.col("size"), F.round("target").cast("long") - F.col("start")))
              .where("words > 0"))
    mixed = (copies.withColumn("block", F.expr("pmod((start div block_words) * step + shift, blocks)"))
             .withColumn("leaf", F.expr("size(filter(ends, e -> e <= block))"))
             .withColumn("low", F.expr("if(leaf = 0, 0L, get(ends, leaf - 1))"))
             .withColumn("shard", F.expr("leaf * parts + (block - low) * parts div (get(ends, leaf) - low)"))
             .select("doc_id", "copy", "words", "shard", F.xxhash64("order", "copy", F.lit(seed)).alias("place")))
    return mixed, (sized.join(wanted.select("t", "source_size", "target"), F.expr("source <=> t"))
                   .select("doc_id", "size", "source_size", "target"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    mixed, sized = mix_sources(docs)
    taken = mixed.groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    return sized.join(taken, F.expr("doc_id <=> id"), "left").drop("id").na.fill(0, ["taken"])
