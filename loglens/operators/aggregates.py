"""Grouped counts and sums. Each runs a partial aggregate before its shuffle,
so a hot key sends one partial row per task rather than one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | list[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str | list[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key (as BIGINT)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name or value))


def count_by_pair(df: DataFrame, group: str, item: str, name: str = "requests") -> DataFrame:
    """Rows per (group, item)."""
    return count_by(df, [group, item], name)
