"""Operators over raw access-log rows (line_id, log_file, ingested_at, line).

A line_id identifies one delivered line, and a repeated delivery is an
identical copy of its row. So every job deduplicates with ``distinct()`` over
line_id and just the columns it needs: rows derived from copies are equal,
the shuffle carries only those columns, the aggregation is hash-based, and
its map-side partial step collapses copies before they cross the network,
however many copies one line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.logline import (
    has_host,
    host_of,
    is_log_record,
    malformed_reason,
    parsed_fields,
    request_url,
)

PARSED_LOG_COLUMNS = [
    "line_id", "log_file", "ingested_at", "host", "ident", "auth_user", "event_time",
    "method", "url", "protocol", "status", "bytes", "referrer", "user_agent",
]


LOG_COLUMNS = ["line_id", "log_file", "ingested_at", "line"]


def dedupe_access_log(log: DataFrame) -> DataFrame:
    """One row per distinct line_id (copies are identical, so any copy will do)."""
    return log.select(*LOG_COLUMNS).distinct()


def _fail_on(condition, message: str):
    """A filter that keeps every row or stops the job. It must be the only
    filter: Spark would run an ``IS NOT NULL`` beside it first and lose the row."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def log_hosts(log: DataFrame, on_malformed: str = "skip") -> DataFrame:
    """Client host of every delivered row: line_id, host.

    The host is the text before the first space (the whole line if none); an
    empty line or a leading space gives ''. NULL lines and lines of only
    spaces have no host: they are skipped, or with ``on_malformed="fail"``
    the job stops on the first one.
    """
    line = F.col("line")
    if on_malformed == "fail":
        kept = _fail_on(~has_host(line), "log line without a host")
    elif on_malformed == "skip":
        kept = has_host(line)
    else:
        raise ValueError("on_malformed must be 'skip' or 'fail'")
    return log.where(kept).select("line_id", host_of(line).alias("host"))


def request_hosts(log: DataFrame) -> DataFrame:
    """Hosts of distinct requests: one (line_id, host) per line_id with a host."""
    return log_hosts(log.select("line_id", "line")).distinct()


def log_requests(log: DataFrame, on_malformed: str = "skip") -> DataFrame:
    """(line_id, host, url) for every delivered row with a well-formed request.

    The URL is the second space-separated piece of the first quoted field
    after trailing spaces are removed, verbatim. Malformed rows (NULL, no
    double quote, fewer than two pieces) give no row; see ``request_rejects``
    for the quarantine, or pass ``on_malformed="fail"`` to stop on them.
    """
    line = F.col("line")
    url = request_url(line)
    if on_malformed == "fail":
        kept = _fail_on(url.isNull(), "malformed log request")
    elif on_malformed == "skip":
        kept = url.isNotNull()
    else:
        raise ValueError("on_malformed must be 'skip' or 'fail'")
    return log.where(kept).select("line_id", host_of(line).alias("host"), url.alias("url"))


def request_rejects(log: DataFrame) -> DataFrame:
    """Quarantine of ``log_requests``: rows whose request is malformed, with line_id."""
    return log.where(request_url(F.col("line")).isNull()).select("line_id", "log_file", "line")


def distinct_requests(log: DataFrame) -> DataFrame:
    """``log_requests`` with each line_id once."""
    return log_requests(log.select("line_id", "line")).distinct()


def parse_log_rows(log: DataFrame) -> DataFrame:
    """Typed request records of every delivered row of a strictly formed line
    (repeated deliveries stay repeated); row-wise, so usable on streams."""
    fields = parsed_fields(F.col("line"))
    named = {**{name: F.col(name) for name in ("line_id", "log_file", "ingested_at")}, **fields}
    return (log.where(is_log_record(F.col("line"), fields["bytes"]))
            .select(*[named[name].alias(name) for name in PARSED_LOG_COLUMNS]).where(F.col("event_time").isNotNull()))


def parse_access_log(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed request records, one per distinct line_id of a strictly formed line.

    event_time is the bracketed local time minus its offset (a UTC instant);
    bytes '-' is NULL; referrer and user_agent are NULL when absent. Lines
    that do not fit go to ``malformed_log_lines``. ``columns`` limits the
    record to line_id and those fields, which is all the deduplicating
    shuffle then carries.

    ``log`` may also be a stored table of typed records (it has an
    event_time column, like the table ``loglens.plans.stores`` writes): its
    rows are already parsed and unique per line_id and are used as they are,
    so analyses of a stored log neither re-parse nor re-deduplicate it.
    """
    wanted = ["line_id"] + [c for c in (columns or PARSED_LOG_COLUMNS) if c != "line_id"]
    if "event_time" in log.columns:
        return log.select(*wanted)
    return parse_log_rows(log).select(*wanted).distinct()


def malformed_log_lines(log: DataFrame) -> DataFrame:
    """Distinct line_ids whose line is not a log record, with the first problem."""
    fields = parsed_fields(F.col("line"))
    reason = malformed_reason(F.col("line"), fields["event_time"], fields["bytes"])
    return (log.select("line_id", "log_file", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())
