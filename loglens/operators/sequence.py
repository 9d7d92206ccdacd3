"""Running maxima over the arrival sequence (line_id order).

A running maximum over all earlier line_ids is a window over the whole table
in one order, which Spark would run in one task. Here line_ids are cut into
blocks of ``block_size`` consecutive ids: each block computes its own running
maximum with a window partitioned by block, and the maximum of all earlier
blocks comes from the block summary (one row per block). A summary of many
blocks is itself cut into blocks, so no task ever orders more than
``most_blocks`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

DEFAULT_BLOCK_SIZE = 100_000
MOST_BLOCKS = 100_000


def max_before(df: DataFrame, value: str, name: str, block_size: int = DEFAULT_BLOCK_SIZE,
               most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among rows with a smaller line_id
    (NULL for the first). line_id must be unique in ``df``.

    The rows and the summary are stored first (eager jobs): both are read twice,
    and the summary's real size then decides whether the last join broadcasts it.
    """
    blocked = df.withColumn("_block", F.floor(F.col("line_id") / F.lit(block_size)))
    in_block = Window.partitionBy("_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    local = materialize(blocked.withColumn("_local", F.max(value).over(in_block)), "block-maxima")
    summary = materialize(local.groupBy("_block").agg(F.max(value).alias("_block_max")), "block-summary")
    if summary.count() > most_blocks:
        numbered = summary.withColumnRenamed("_block", "line_id")
        prefix = (max_before(numbered, "_block_max", "_earlier", max(block_size, 2), most_blocks)
                  .select(F.col("line_id").alias("_block"), F.col("_earlier").alias("_prefix")))
    else:
        earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        prefix = summary.select("_block", F.max("_block_max").over(earlier_blocks).alias("_prefix"))
    return (local.join(materialize(prefix, "block-prefixes"), "_block")
            .withColumn(name, F.greatest("_local", "_prefix"))
            .drop("_block", "_local", "_prefix"))
