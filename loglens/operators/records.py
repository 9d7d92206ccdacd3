"""Parsing raw ``user_id,message`` lines (line_id, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.messages import message_fields


def message_records(lines: DataFrame) -> DataFrame:
    """(line_id, user_id, message) for lines with exactly two fields after
    trailing commas are removed; all other lines are dropped silently."""
    fields = message_fields(F.col("line"))
    return (lines.select("line_id", fields.alias("_f"))
            .where(F.size("_f") == 2)
            .select("line_id", F.get("_f", 0).alias("user_id"), F.get("_f", 1).alias("message")))


def message_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines ``message_records`` drops: line_id, line and its field count
    (NULL for a NULL line)."""
    fields = message_fields(F.col("line"))
    count = F.when(F.col("line").isNotNull(), F.size(fields)).cast("int")
    return (lines.select("line_id", "line", count.alias("fields"))
            .where(F.col("fields").isNull() | (F.col("fields") != 2)))
