"""Stored outputs of the parsing jobs: the typed log table, partitioned by
UTC event date, and quarantine tables of the lines a parser rejects.

Each store is one Spark write to a new folder; existing data is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logline import host_of, request_url
from loglens.functions.timecols import utc_date
from loglens.operators.logs import PARSED_LOG_COLUMNS, malformed_log_lines, parse_access_log, request_rejects
from loglens.operators.records import message_line_rejects

EVENT_DATE = "event_date"
# Named so that a table without any record can be read back.
PARSED_LOG_SCHEMA = ("line_id bigint, log_file string, ingested_at timestamp, host string, ident string, "
                     "auth_user string, event_time timestamp, method string, url string, protocol string, "
                     f"status int, bytes bigint, referrer string, user_agent string, {EVENT_DATE} date")


def store_parsed_log(log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed records (each line_id once) partitioned by UTC event
    date to ``table_path``, and the lines that do not parse, with line_id and
    reason, to ``quarantine_path``.

    Copies collapse map-side in the deduplication first; the unique records
    are then range-partitioned on (event date, line_id), so each task writes
    one or two date folders (about one file per task rather than one per
    task and date) and a busy day is spread over several tasks.
    """
    records = (parse_access_log(log).withColumn(EVENT_DATE, utc_date(F.col("event_time")))
               .repartitionByRange(F.col(EVENT_DATE), F.col("line_id")))
    records.write.partitionBy(EVENT_DATE).parquet(table_path)
    malformed_log_lines(log).write.parquet(quarantine_path)


def read_parsed_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored typed records, without the partition column."""
    return spark.read.schema(PARSED_LOG_SCHEMA).parquet(table_path).select(*PARSED_LOG_COLUMNS)


def store_rejects(rejects: DataFrame, quarantine_path: str) -> DataFrame:
    """Write a quarantine table and return it as stored."""
    rejects.write.parquet(quarantine_path)
    return rejects.sparkSession.read.parquet(quarantine_path)


def quarantine_malformed_lines(log: DataFrame, quarantine_path: str) -> DataFrame:
    """Store and return the log lines that are not request records."""
    return store_rejects(malformed_log_lines(log), quarantine_path)


def quarantine_message_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Store and return the message lines the message parser drops."""
    return store_rejects(message_line_rejects(lines), quarantine_path)


def quarantine_request_rejects(log: DataFrame, quarantine_path: str) -> DataFrame:
    """Store and return the log lines without a readable quoted request,
    each line_id once."""
    return store_rejects(request_rejects(log).distinct(), quarantine_path)


URL_COUNTS_SCHEMA = "host string, url string, line_id bigint, log_file string, line string, n bigint, readable boolean"


def store_url_counts(log: DataFrame, path: str) -> None:
    """Read the log once for the URL report, and write two partitions to ``path``: the
    requests per (host, url), and each distinct line without a readable request.

    A readable line keeps only host and URL when it is grouped, an unreadable one only
    what identifies it, so the first kind adds up and the second stays apart.
    """
    line, url = F.col("line"), request_url(F.col("line"))
    rows = log.select(
        "line_id", url.alias("url"), F.when(url.isNotNull(), host_of(line)).alias("host"),
        F.when(url.isNull(), F.col("log_file")).alias("log_file"), F.when(url.isNull(), line).alias("line")).distinct()
    kept_id = F.when(F.col("url").isNull(), F.col("line_id")).alias("line_id")
    (rows.groupBy("host", "url", kept_id, "log_file", "line").agg(F.count(F.lit(1)).alias("n"))
     .withColumn("readable", F.col("url").isNotNull()).write.partitionBy("readable").parquet(path))


def read_url_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored requests per (host, url): host, url, n."""
    return spark.read.schema(URL_COUNTS_SCHEMA).parquet(path).where("readable").select("host", "url", "n")


def read_url_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines without a readable request: line_id, log_file, line."""
    return spark.read.schema(URL_COUNTS_SCHEMA).parquet(path).where("NOT readable").select("line_id", "log_file", "line")
