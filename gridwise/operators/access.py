"""Batch matching of credential checks against the user registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.functions.values import strip_whitespace


def match_digests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Requests whose trimmed name and SHA-256 digest match a registered user.

    The name must equal the registry name exactly (case matters) after
    surrounding white space is removed; the lower-case hex SHA-256 of the
    passphrase's UTF-8 bytes must equal the stored hash.  NULL passphrases
    and empty names never match.  An equi-join on both columns: the digest
    is computed once per request, never per candidate pair.
    """
    keyed = (requests
             .select("request_id", strip_whitespace("username").alias("username"),
                     F.sha2(F.col("passphrase"), 256).alias("password_hash"))
             .where((F.col("username") != "") & F.col("password_hash").isNotNull()))
    users = registry.select("username", "password_hash", "role")
    return keyed.join(users, ["username", "password_hash"]).select(
        "request_id", "username", "role")
