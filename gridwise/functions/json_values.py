"""Extraction of numbers from stored model output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key under which the stored model output holds its point prediction.
PREDICTION_KEY = "output_feature_0"


def prediction_value(text: Column | str, key: str = PREDICTION_KEY) -> Column:
    """The double under ``key`` of a JSON object held as text.

    NULL when the text is NULL, is not a JSON object, lacks the key or holds a
    JSON null.  White space and line breaks inside the JSON do not matter.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_variant_get(F.try_parse_json(c), f"$.{key}", "double")
