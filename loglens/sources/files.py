"""Text-file sources: raw lines and first-separator key/value lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.sets import tagged_union


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the file(s) or folder(s): column ``line``.

    LF, CRLF and CR all end a line, empty lines are rows, no row appears for a
    final line ending, and a UTF-8 byte-order mark at the start of a file is
    dropped. Large files are split across tasks.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def split_key_value(lines: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """Cut each line at its first ``sep``: ``key`` before it, ``value`` after it.

    Later separators belong to the value; a line without ``sep`` is all key
    with value ''. Nothing is trimmed or unquoted.
    """
    line = F.col(column)
    at = F.instr(line, sep)
    value = F.when(at > 0, line.substr(at + F.lit(len(sep)), F.length(line)))
    return lines.select(
        F.substring_index(line, sep, 1).alias("key"),
        F.coalesce(value, F.lit("")).alias("value"),
    )


def read_key_value(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """Headerless key/value text files: one row per line, columns key and value."""
    return split_key_value(read_lines(spark, path), "line", sep)



def read_sources(spark: SparkSession, sources: dict) -> DataFrame:
    """Load several inputs, each with its own reader, into one keyed table.

    ``sources`` maps a tag to ``(path, reader, key_column, payload_column)``,
    where ``reader(spark, path)`` returns a DataFrame. The result has columns
    key, tag and payload, with every row of every input; see
    ``loglens.operators.sets.tagged_union``.
    """
    parts = []
    for tag, (path, reader, key, payload) in sources.items():
        parts.append((reader(spark, path), key, tag, payload))
    return tagged_union(parts)
