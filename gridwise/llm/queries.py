"""Ready-to-run queries over a folder of tables: ``fn(spark, data_dir) -> DataFrame``.

Each applies one operator, with its production parameters, to the whole
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwise.llm.byte_pairs import encode_documents
from gridwise.llm.fingerprints import fingerprint_documents
from gridwise.llm.language_id import identify_languages
from gridwise.llm.license_scan import license_notices
from gridwise.llm.mixing import mix_report
from gridwise.llm.near_duplicates import near_duplicate_groups
from gridwise.llm.personal_data import personal_data_report
from gridwise.llm.phrases import mine_phrases
from gridwise.llm.pseudo_likelihood import score_documents
from gridwise.llm.quality_rules import quality_verdicts
from gridwise.llm.repeated_passages import remove_repeated_passages
from gridwise.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the corpus."""
    return score_documents(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-preserving fingerprint of every document and of an edited copy of it."""
    return fingerprint_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that occur elsewhere."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mix_report(_table(spark, data_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return encode_documents(_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(_table(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_notices(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data_report(_table(spark, data_dir, "documents"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, data_dir, "documents"))
