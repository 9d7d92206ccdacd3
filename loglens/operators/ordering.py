"""Ordering operators.

Global orders are range-partitioned sorts over the full sort key, so even a
hot leading key is spread across adjacent partitions. ``with_position``
numbers the rows of a global order without moving them into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root, materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending byte order on ``key``, ties broken by the other columns (NULL first)."""
    others = [c for c in df.columns if c != key]
    return df.orderBy(F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others])


def sort_by_count(df: DataFrame, key: str, count: str) -> DataFrame:
    """Largest ``count`` first, ties by ``key`` ascending; every row kept."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def within_group_order(group: str, item: str, count: str) -> list[Column]:
    """Group ascending, then count descending, then item ascending."""
    return [F.col(group).asc(), F.col(count).desc(), F.col(item).asc()]


def sort_within_group(df: DataFrame, group: str, item: str, count: str) -> DataFrame:
    """Secondary sort: each group's rows together, busiest item first."""
    return df.orderBy(*within_group_order(group, item, count))


def cluster_by_group(df: DataFrame, group: str, item: str, count: str, n: int,
                     file_column: str = "file") -> DataFrame:
    """Lay rows out as ``n`` files, each group wholly in one, each file in
    group-then-count order. ``file_column`` is the file number of the row.

    A whole group lands in one task by design; use it for aggregated reports.
    """
    return (df.repartition(n, F.col(group))
            .sortWithinPartitions(*within_group_order(group, item, count))
            .withColumn(file_column, F.spark_partition_id()))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Rows of ``df`` with their 1-based position in the order ``order``.

    The rows are range-sorted and each gets an id encoding its partition and
    its index within the partition; the sorted rows are written once to the
    shared checkpoint folder, so numbering reads a fixed order and a lost
    executor does not force a re-sort. Rows per partition (one small row per
    partition, collected like ``zipWithIndex`` does) give each partition's
    starting offset. The result is not stored in order; sort by ``name`` to
    read it in order.
    """
    checkpoint_root(df.sparkSession)
    ordered = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()),
                          "positions")
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_rows"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part bigint, _offset bigint")
    index = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offset_df), "_part")
            .select((F.col("_offset") + index + F.lit(1)).alias(name), *df.columns))
