"""Name reconciliation: patches, aliases and deny lists as joins.

Rules are data (a rules table with ``source``, ``kind``, ``match_value`` and
``replacement``), never code. Each rule kind is a join against the small
rules table, so the work stays map-side (a broadcast hash join chosen by
the planner from the table's size) however large the data side grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_ws


def rules_of(rules: DataFrame, source: str, kind: str) -> DataFrame:
    """``(match_value, replacement)`` of one source and rule kind."""
    return rules.where((F.col("source") == source) & (F.col("kind") == kind)).select(
        "match_value", "replacement"
    )


def canonicalize(df: DataFrame, column: str, aliases: DataFrame, out: str) -> DataFrame:
    """Add ``out``: ``column`` stripped of surrounding whitespace, then replaced by
    an exact, case-sensitive alias (one hop). Unmatched values pass through and
    NULL stays NULL."""
    lookup = aliases.select(F.col("match_value").alias("_alias_key"), F.col("replacement").alias("_alias_to"))
    trimmed = df.withColumn("_alias_key", strip_ws(F.col(column)))
    joined = trimmed.join(lookup, "_alias_key", "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_to"), F.col("_alias_key"))).drop(
        "_alias_key", "_alias_to"
    )


def exclude_values(df: DataFrame, column: str, denied: DataFrame) -> DataFrame:
    """Drop rows whose raw, untrimmed ``column`` equals a denied value; NULLs stay."""
    deny = denied.select(F.col("match_value").alias("_deny_value")).distinct()
    return df.join(deny, df[column] == deny["_deny_value"], "left_anti")


def flag_denied(df: DataFrame, column: str, denied: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: the raw value is on the deny list (NULL is never denied)."""
    deny = denied.select(F.col("match_value").alias("_deny_value"), F.lit(True).alias("_deny_hit")).distinct()
    joined = df.join(deny, df[column] == deny["_deny_value"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_deny_hit"), F.lit(False))).drop("_deny_value", "_deny_hit")


def patch_values(df: DataFrame, key: str, column: str, patches: DataFrame, flag: str | None = None) -> DataFrame:
    """Overwrite ``column`` on rows whose ``key`` equals a patch's match_value."""
    lookup = patches.select(F.col("match_value").alias("_patch_key"), F.col("replacement").alias("_patch_to"))
    joined = df.join(lookup, df[key] == lookup["_patch_key"], "left")
    if flag:
        joined = joined.withColumn(flag, F.col("_patch_key").isNotNull())
    return joined.withColumn(column, F.coalesce(F.col("_patch_to"), F.col(column))).drop("_patch_key", "_patch_to")
