"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Every document is a set of shingles (runs of five words).  One pass over a
set under a random permutation gives two signature values, the smallest and
the largest image, so a signature of 2n values costs n hash evaluations.
Both agree between two sets with a probability equal to their Jaccard
similarity.  Signatures are cut into bands; documents that share a band are
candidates, and a link is accepted only on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.components import connected_components, settle
from gridwise.llm.words import NOT_SPACE, blocks, mix, utf8, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 85
#: Hash evaluations per shingle; the signature has twice as many values.
PERMUTATIONS = 40
#: Signature values in a band.  With 16 bands of five, a pair at 85 % similarity has no common
#: band once in twelve thousand; with 20 bands of four, once in 2.6 million.
BAND_VALUES = 4
#: Documents of one band that are compared in one task.
_BLOCK = 2048

_random = np.random.default_rng(77)
_FLIP = _random.integers(0, 1 << 63, 512, dtype=np.uint64)
_FACTOR = _random.integers(0, 1 << 62, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one element, its whole
    sequence; one without words has none.
    """
    factors = _FACTOR[256:256 + size]
    for _, data, ends in blocks(*utf8(column)):
        first, last, texts = word_spans(data, ends, NOT_SPACE)
        words = word_hashes(data, first, last)
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(size):
            runs += words[k:k + n] * factors[k]
        runs = mix(runs)
        for start, stop in zip(texts[:-1].tolist(), texts[1:].tolist()):
            if stop - start >= size:
                yield np.unique(runs[start:stop - size + 1])
            elif stop > start:
                short = words[start:stop] * factors[:stop - start]
                yield mix(short.sum(keepdims=True) ^ np.uint64(stop - start))
            else:
                yield np.zeros(0, np.uint64)


def min_max_signature(shingles: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """The smallest and the largest image of a set under each permutation."""
    low = np.full(permutations, (1 << 64) - 1, np.uint64)
    high = np.zeros(permutations, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounded memory for very long texts
        part = shingles[at:at + 4096]
        images = (part ^ _FLIP[:permutations, None]) * _FACTOR[:permutations, None]
        np.minimum(low, images.min(axis=1), out=low)
        np.maximum(high, images.max(axis=1), out=high)
    return np.concatenate([low, high])


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(permutations: int, values: int, size: int):
    """Batches (id, text) -> (id, n_shingles, set_key, bands)."""
    n_bands = 2 * permutations // values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                keys.append(set_key(shingles))
                if len(shingles):
                    signature = min_max_signature(shingles, permutations)[:n_bands * values]
                    parts = signature.reshape(values, n_bands) * _FACTOR[300:300 + values, None]
                    bands.append(mix(parts.sum(axis=0) + np.arange(n_bands, dtype=np.uint64)))
                else:
                    bands.append(np.zeros(0, np.uint64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["id", "n_shingles", "set_key", "bands"])
    return run


def _links(percent: int, size: int):
    """Documents of one band, or of two blocks of it -> links that join all that are similar enough.

    Both sides of a link are compared on their full sets.  Documents already
    joined here are not compared again, and a pair that shares several bands
    is compared in the first of them only.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        sets = [*shingle_sets(table.column("text").combine_chunks(), size)]
        # Rows that share an id come with each other's keys; each text stays with its own, once.
        own = {(i, key): k for k, (i, key) in enumerate(zip(table.column("id").to_pylist(), table.column("set_key").to_pylist()))
               if key == set_key(sets[k])}
        sets, table = [sets[k] for k in own.values()], table.take(pa.array(own.values(), pa.int64()))
        ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
        bands = np.array(table.column("bands").to_pylist(), np.int64)
        here = int(np.flatnonzero((bands == table.column("band")[0].as_py()).all(axis=0))[0])
        count = np.array([*map(len, sets)])
        crossing = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        group = np.arange(len(ids))
        found = []
        for k in range(1, len(ids)):
            may = (group[:k] != group[k]) & (100 * np.minimum(count[:k], count[k]) >= percent * np.maximum(count[:k], count[k]))
            if crossing:
                may &= block[:k] != block[k]
            near = np.flatnonzero(may)
            near = near[~(bands[near, :here] == bands[k, :here]).any(axis=1)]
            for other in near.tolist():
                if group[other] == group[k]:
                    continue
                both = len(np.intersect1d(sets[other], sets[k], assume_unique=True))
                if 100 * both >= percent * (count[other] + count[k] - both):
                    found.append((ids[other], ids[k]))
                    group[group == group[k]] = group[other]
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def near_duplicate_groups(docs: DataFrame, percent: int = MIN_PERCENT, size: int = SHINGLE_WORDS,
                          permutations: int = PERMUTATIONS, values: int = BAND_VALUES) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Documents whose sets have a Jaccard similarity of at least ``percent``
    are linked; ``component_id`` is the smallest doc_id reachable over links
    and ``kept`` marks the document that stays.  Equal sets are merged before
    any comparison, so a group of exact copies costs one row.  The documents
    of a band meet in blocks of bounded size, where those already joined are
    not compared again: a large group of near copies never yields all of its
    pairs.

    Null or blank texts have no shingles and stay, linked with nothing.  Rows
    that repeat a doc_id count as one node and each is returned.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = settle(texts.mapInArrow(_signatures(permutations, values, size),
                                     "id long, n_shingles long, set_key binary, bands array<long>"))
    filled = signed.where("n_shingles > 0")
    sets = filled.groupBy("set_key").agg(F.min("id").alias("rep"))
    reps = filled.join(sets, "set_key").where("id = rep").dropDuplicates(["id", "set_key"])
    entries = reps.select(F.posexplode("bands").alias("at", "band"), "id", "set_key")
    # Copies mostly share many bands with the same members; the first band of each such set is enough.
    shared = (entries.groupBy("band", "at")
              .agg(F.count("*").alias("count"), F.expr("bit_xor(xxhash64(set_key))").alias("x"),
                   F.expr("bit_xor(xxhash64(set_key, 1))").alias("y"))
              .where("count > 1").groupBy("count", "x", "y").agg(F.min_by("band", "at").alias("band"))
              .select("band", F.expr(f"cast(ceil(count / {_BLOCK}) as int)").alias("blocks")))
    crowded = settle(entries.drop("at").join(shared, "band").withColumn("block", F.expr("cast(pmod(xxhash64(set_key), blocks) as int)")))
    known = (texts.join(crowded.select("id").distinct(), "id").withColumn("copy", F.xxhash64("text")).dropDuplicates(["id", "copy"])
             .join(reps.select("id", "set_key", "bands"), "id").drop("copy"))
    # A band with many documents is cut into blocks; every two of them meet in a task of their own.
    met = (crowded.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
           .select("band", "id", "set_key", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    links = (met.join(known, ["id", "set_key"]).groupBy("band", "i", "j")
             .applyInArrow(_links(percent, size), "a long, b long"))
    groups = connected_components(links)

    found = (signed.select("id", "n_shingles", "set_key").join(sets, "set_key", "left")
             .withColumn("rep", F.when(F.col("n_shingles") > 0, F.col("rep")).otherwise(F.col("id")))
             .join(groups.withColumnRenamed("node", "rep"), "rep", "left"))
    component = F.coalesce("component", "rep", "id")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))
