"""Event-time windows over the log stream.

Rows are parsed strictly (as ``parse_access_log``), watermarked on their
event time with a lateness allowance, and deduplicated on line_id within the
watermark (copies share their event time). Windows are written in append
mode to a Parquet sink, which commits each micro-batch exactly once: an hour
or a session is written once, when the watermark has passed its end. Rows
later than the allowance may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.logs import parse_log_rows

# Spark drops rows at the watermark as well as below it. Log times are whole
# seconds, so one more second keeps a row that is exactly 48 hours late.
LATENESS = "48 hours 1 second"
# A new visit starts only after a gap of strictly more than 30 minutes.
# Spark merges session windows that overlap, and a request opens the window
# [t, t + gap); one extra microsecond makes a gap of exactly 30 minutes
# overlap and so stay in the visit.
SESSION_GAP = "30 minutes 1 microsecond"


def _watermarked(log_stream: DataFrame, lateness: str) -> DataFrame:
    return (parse_log_rows(log_stream)
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["line_id"]))


def hourly_request_counts(log_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Requests per UTC hour of event time: hour_start, requests."""
    return (_watermarked(log_stream, lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("hour_start"), "requests"))


def session_summaries(log_stream: DataFrame, lateness: str = LATENESS,
                      gap: str = SESSION_GAP) -> DataFrame:
    """Host visits: host, session_start, session_end, requests."""
    return (_watermarked(log_stream, lateness)
            .groupBy("host", F.session_window("event_time", gap).alias("w"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"))
            .select("host", "session_start", "session_end", "requests"))


def _start_append(result: DataFrame, output_path: str, checkpoint_path: str,
                  available_now: bool) -> StreamingQuery:
    writer = (result.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hourly_requests(log_stream: DataFrame, output_path: str, checkpoint_path: str,
                          available_now: bool = True, lateness: str = LATENESS) -> StreamingQuery:
    """Write final hourly counts to ``output_path`` as the stream advances."""
    return _start_append(hourly_request_counts(log_stream, lateness), output_path, checkpoint_path,
                         available_now)


def start_sessions(log_stream: DataFrame, output_path: str, checkpoint_path: str,
                   available_now: bool = True, lateness: str = LATENESS) -> StreamingQuery:
    """Write closed host visits to ``output_path`` as the stream advances."""
    return _start_append(session_summaries(log_stream, lateness), output_path, checkpoint_path,
                         available_now)
