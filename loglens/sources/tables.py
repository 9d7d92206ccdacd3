"""Loading the input tables from a folder of Parquet files (``<folder>/<name>.parquet``).

Only the columns a job selects are read: Parquet scans prune columns and take
pushed-down filters, so the loaders return the whole table lazily.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG = "access_log"
HOST_COUNTRY = "host_country"
USERS = "users"
MESSAGE_LINES = "message_lines"
TEXT_LINES = "text_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table that may not have been written yet: None only if ``path`` is missing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log rows: line_id, log_file, ingested_at, line."""
    return read_table(spark, folder, ACCESS_LOG)


def host_country(spark: SparkSession, folder: str) -> DataFrame:
    """Host lookup rows: host, country."""
    return read_table(spark, folder, HOST_COUNTRY)


def lookup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Host lookup rows as delivered: host, country, received_at."""
    return read_table(spark, folder, "lookup_batches")


def users(spark: SparkSession, folder: str) -> DataFrame:
    """User records: user_id, name."""
    return read_table(spark, folder, USERS)


def message_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message lines: line_id, line."""
    return read_table(spark, folder, MESSAGE_LINES)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text lines: line_id, source, text."""
    return read_table(spark, folder, TEXT_LINES)
