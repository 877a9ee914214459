"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, as a table, and
returns documents again (``doc_id, text, lang, source, n_chars``); the last
returns their tokens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.llm.byte_pairs import encode_documents
from gridwise.llm.mixing import mix_sources
from gridwise.llm.near_duplicates import near_duplicate_groups
from gridwise.llm.quality_rules import passing_documents
from gridwise.llm.repeated_passages import remove_repeated_passages
from gridwise.sources.store import default_store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents whose shingle sets are at least this similar are near copies in training text.
NEAR_PERCENT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` that tells them apart where doc_ids repeat or are missing."""
    return docs.select(*COLUMNS, F.xxhash64(F.isnull("doc_id"), "doc_id", "text").alias("key"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return passing_documents(docs.select(*COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest doc_id.

    Rows count by their text, whatever their doc_id: different texts under
    one doc_id all stay, and so do those without a doc_id.  Within a group, a
    row without one is kept only if no other has any.
    """
    keyed = _keyed(docs)
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"), percent=NEAR_PERCENT)
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    kept = (keyed.select("key", "doc_id").distinct()
            .join(groups.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key")
            .groupBy("component_id").agg(F.min_by("key", order).alias("key")).select("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that several of them share; emptied ones go.

    Passages count as long by their words or by their bytes: short words fill
    few bytes, and some languages write no spaces between words.
    """
    left = remove_repeated_passages(docs, keep_text=True, carry=("lang", "source"), by_words=True).where("length(kept_text) > 0")
    return left.select("doc_id", F.col("kept_text").alias("text"), "lang", "source",
                       F.char_length("kept_text").cast("long").alias("n_chars"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in the mix's order.

    A copy of which the mix takes only the first words is cut after them.
    """
    # Texts of different sources may have become equal; the mix takes each for its own source.
    keyed = _keyed(docs).withColumn("key", F.xxhash64("key", F.isnull("source"), "source"))
    mixed, _ = mix_sources(keyed.select(F.col("key").alias("doc_id"), "text", "source"))
    taken = (keyed.join(mixed.withColumnRenamed("doc_id", "key"), "key")
             .withColumn("size", F.expr(r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')")))
    cut = F.expr(r"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), 1, cast(words as int)), '')")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text"))
    return (taken.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
            .repartition("shard").sortWithinPartitions("shard", "place").select(*COLUMNS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return encode_documents(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_to_weights),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    store = default_store(spark)
    for number, (_, stage) in enumerate(STAGES):
        name = f"corpus-{number}-{uuid.uuid4().hex[:8]}"
        store.overwrite(stage(spark, docs, sf_dir), name)
        docs = store.read(name)
    return docs
