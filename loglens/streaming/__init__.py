"""Structured Streaming versions of the log and text jobs.

* ``ingest``: appends newly arrived log rows to a stored table, each line_id
  once, exactly once across restarts.
* ``counts``: running requests-per-country and word totals, updated after
  every micro-batch and restart-safe.
* ``windows``: event-time hourly counts and host sessions with a lateness
  allowance, each window emitted once when final.
"""

from loglens.streaming.counts import start_country_counts, start_word_counts
from loglens.streaming.ingest import LogAppender, start_log_ingest
from loglens.streaming.windows import (
    hourly_request_counts,
    session_summaries,
    start_hourly_requests,
    start_sessions,
)

__all__ = [
    "LogAppender",
    "start_log_ingest",
    "start_country_counts",
    "start_word_counts",
    "hourly_request_counts",
    "session_summaries",
    "start_hourly_requests",
    "start_sessions",
]
