"""Tagged unions and co-grouping of keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(parts: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """UNION ALL of ``(df, key_column, tag, payload_column)`` parts as
    (key, tag, payload); duplicates kept."""
    frames = [
        df.select(F.col(key).cast("string").alias("key"), F.lit(tag).alias("tag"),
                  F.col(payload).cast("string").alias("payload"))
        for df, key, tag, payload in parts
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def cogroup_rows(parts: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """All rows of every part with equal keys adjacent.

    A global sort on (key, tag, payload): rows of one key are contiguous
    across partition boundaries, and a key holding a large share of rows is
    spread over adjacent tasks rather than one.
    """
    return tagged_union(parts).orderBy(
        F.col("key").asc_nulls_first(), F.col("tag").asc(), F.col("payload").asc_nulls_first())
