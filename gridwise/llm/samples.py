"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.operators.graph import settle

#: Picked ids that are sent to every task, some 2 MB; more are joined like any other rows.
_BROADCAST_IDS = 100_000
#: Parts in which the documents of one label are ranked.
_SHARES = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, text, label)``: for each value of ``label`` at most ``per_label`` documents.

    Documents are taken in the order of a hash of their id, so the sample is
    random and repeats.  Ids are picked before any text is read, first within
    shares of a label and then among those, so that no task ranks all of a
    frequent label.  They are few and go to the documents, so that texts
    which are not picked stay where they are.
    """
    first = "row_number() over (partition by {} order by xxhash64(_id), _id) as at"
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
           .select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
           .withColumn("share", F.expr(f"pmod(xxhash64(_id, 1), {_SHARES})"))
           .selectExpr("*", first.format("label, share")).where(F.col("at") <= per_label).drop("at")
           .selectExpr("*", first.format("label")).where(F.col("at") <= per_label).drop("at", "share"))
    ids = settle(ids)
    if ids.count() <= _BROADCAST_IDS:
        ids = F.broadcast(ids)
    return (docs.select("doc_id", "text").where("text is not null").join(ids, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))
