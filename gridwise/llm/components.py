"""Tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridwise.operators.graph import connected_components, settle
from gridwise.sources.store import default_store

__all__ = ["connected_components", "settle", "stored"]


def stored(df: DataFrame) -> DataFrame:
    """Like ``settle``, as a Parquet table: smaller for many rows with few distinct values."""
    store = default_store(df.sparkSession)
    store.overwrite(df, "rows")
    return store.read("rows")
