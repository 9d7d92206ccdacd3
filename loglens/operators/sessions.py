"""Gap-based sessions (visits) of a host's requests.

A session starts at a host's first request and at every request more than
``gap`` after the previous one (ordered by time, then line_id).

A plain window over each host would put a host's whole history into one task,
and one crawler can make a large share of all requests. Instead requests are
cut into (host, time bucket) cells: sessions are found inside each cell with a
window, and cells are stitched together through a per-cell summary (first and
last time, local sessions), which has at most one row per host and bucket. A
session crossing bucket boundaries, even a days-long crawl, gets the start of
the cell where it began.

Each result stores only what it needs of the cells, once, in the shared
checkpoint folder (an eager job): ``sessions`` stores one row per URL of a
local session, which the windows' own partitioning allows without a further
shuffle; ``transitions`` counts pairs inside the cells and takes only the pair
that crosses into a cell from the summary; ``session_rows`` joins every request
with the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_BUCKET_SECONDS = 15 * 60


def _cells(rows: DataFrame, gap: int, bucket_seconds: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Requests with their cell (host, _b), the time and URL before them in it,
    and the start of their session as far as the cell shows it."""
    t = F.unix_micros("event_time")
    cells = rows.select("host", "event_time", "line_id", "url", *carry, t.alias("_t"),
                        F.floor(t / F.lit(bucket_seconds * 1_000_000)).alias("_b"))
    in_cell = Window.partitionBy("host", "_b").orderBy("_t", "line_id")
    prev_t = F.lag("_t").over(in_cell)
    cells = (cells.withColumn("_prev_t", prev_t)
             .withColumn("_prev_url", F.lag("url").over(in_cell))
             .withColumn("_new", F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > gap)))
    running = in_cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.withColumn("_local_start", F.max(F.when(F.col("_new"), F.col("_t"))).over(running))


def _linked(summary: DataFrame, gap: int) -> DataFrame:
    """One row per cell (with _first_t, _last_t, _local_sessions and
    _last_local_start) plus whether the cell continues the session before it,
    and where that session started."""
    by_bucket = Window.partitionBy("host").orderBy("_b")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_t").over(by_bucket)
    summary = (summary.withColumn("_continues", prev_last.isNotNull() & (F.col("_first_t") - prev_last <= gap))
               .withColumn("_reset", ~(F.col("_continues") & (F.col("_local_sessions") == 1))))
    return summary.withColumn(
        "_incoming_start", F.max(F.when(F.col("_reset"), F.col("_last_local_start"))).over(before))


def _summary_with_urls(cells: DataFrame, gap: int) -> DataFrame:
    """The linked summary of stored cells, with each cell's first URL and the
    last URL of the cell before it."""
    order = F.struct("_t", "line_id")
    summary = cells.groupBy("host", "_b").agg(
        F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"),
        F.count_if("_new").alias("_local_sessions"),
        F.max("_local_start").alias("_last_local_start"),
        F.min_by("url", order).alias("_first_url"), F.max_by("url", order).alias("_last_url"))
    by_bucket = Window.partitionBy("host").orderBy("_b")
    return _linked(summary, gap).withColumn("_carried_url", F.lag("_last_url").over(by_bucket))


def _start() -> Column:
    """A request's session start, from its cell's columns and the summary's."""
    carried = F.col("_continues") & (F.col("_local_start") == F.col("_first_t"))
    return F.timestamp_micros(F.when(carried, F.col("_incoming_start")).otherwise(F.col("_local_start")))


def session_rows(rows: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each request with its session's start and the previous URL of its session.

    ``rows`` has host, event_time, line_id and url, plus the ``carry``
    columns, which are passed through. Adds session_start (the event_time of
    the session's first request) and prev_url (NULL for the first request of
    a session).
    """
    gap = gap_seconds * 1_000_000
    cells = materialize(_cells(rows, gap, bucket_seconds, carry), "session-cells")
    joined = cells.join(_summary_with_urls(cells, gap).select(
        "host", "_b", "_first_t", "_continues", "_carried_url", "_incoming_start"), ["host", "_b"])
    prev_url = (F.when(F.col("_prev_t").isNotNull() & ~F.col("_new"), F.col("_prev_url"))
                .when(F.col("_prev_t").isNull() & F.col("_continues"), F.col("_carried_url")))
    return joined.select("host", "event_time", "line_id", "url", *carry,
                         _start().alias("session_start"), prev_url.alias("prev_url"))


def _visited(rows: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Rows (host, session_start, url, _end, _n) that hold each URL of a session once
    or more, with the last time and number of the requests they stand for."""
    gap = gap_seconds * 1_000_000
    visited = materialize(
        _cells(rows, gap, bucket_seconds).groupBy("host", "_b", "_local_start", "url")
        .agg(F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n")), "session-urls")
    summary = _linked(visited.groupBy("host", "_b").agg(
        F.min("_local_start").alias("_first_t"), F.max("_end").alias("_last_t"),
        F.countDistinct("_local_start").alias("_local_sessions"),
        F.max("_local_start").alias("_last_local_start")), gap)
    joined = visited.join(summary.select("host", "_b", "_first_t", "_continues", "_incoming_start"), ["host", "_b"])
    return joined.select("host", _start().alias("session_start"), "url", "_end", "_n")


def session_urls(rows: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session and URL requested in it: host, session_start, url."""
    return _visited(rows, gap_seconds, bucket_seconds).select("host", "session_start", "url").distinct()


def sessions(rows: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session: host, session_start, session_end, requests, urls."""
    return (_visited(rows, gap_seconds, bucket_seconds).groupBy("host", "session_start")
            .agg(F.timestamp_micros(F.max("_end")).alias("session_end"), F.sum("_n").alias("requests"),
                 F.countDistinct("url").alias("urls")))


def transitions(rows: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts of consecutive (from_url, to_url) pairs within sessions."""
    gap = gap_seconds * 1_000_000
    cells = materialize(_cells(rows, gap, bucket_seconds).select(
        "host", "_b", "_t", "line_id", "url", "_prev_url", "_new", "_local_start"), "session-cells")
    inside = cells.where(~F.col("_new")).select(F.col("_prev_url").alias("from_url"), F.col("url").alias("to_url"))
    across = _summary_with_urls(cells, gap).where("_continues").select("_carried_url", "_first_url")
    return (inside.union(across).where(F.col("from_url").isNotNull()).groupBy("from_url", "to_url")
            .agg(F.count(F.lit(1)).alias("transitions")))
