"""Visits (sessions) of hosts, transitions between URLs, and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timecols import seconds_between
from loglens.operators.logs import parse_access_log
from loglens.operators.lookup import unique_lookup
from loglens.operators.sequence import max_before
from loglens.operators.sessions import session_rows, sessions, transitions
from loglens.plans.reports import UNIQUE_LOOKUP_SQL
from loglens.plans.traffic import PARSED_LOG_SQL

LATE_SECONDS = 3600


def _visit_rows(log: DataFrame) -> DataFrame:
    return parse_access_log(log, ["host", "event_time", "url"])


def sessionize_hosts(log: DataFrame) -> DataFrame:
    """Each host's visits: requests more than 30 minutes apart start a new one."""
    return sessions(_visit_rows(log))


# Sessions in DuckDB: a new session where the gap to the host's previous
# request exceeds 30 minutes.
SESSION_ROWS_SQL = f"""
{PARSED_LOG_SQL},
ordered AS (
  SELECT host, event_time, line_id, url,
         lag(event_time) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_time,
         lag(url) OVER (PARTITION BY host ORDER BY event_time, line_id) AS prev_url
  FROM parsed_log
),
flagged AS (
  SELECT *, CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS is_new
  FROM ordered
),
session_rows AS (
  SELECT *, sum(is_new) OVER (PARTITION BY host ORDER BY event_time, line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
)"""

SESSIONIZE_HOSTS_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS requests, count(DISTINCT url)::BIGINT AS urls
FROM session_rows GROUP BY host, session_no
"""


def session_stats_per_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country label: visits, mean requests per visit, mean visit length (s)."""
    visits = sessionize_hosts(log).join(unique_lookup(lookup), "host")
    return visits.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(seconds_between(F.col("session_end"), F.col("session_start"))).alias("avg_seconds"))


SESSION_STATS_PER_COUNTRY_SQL = f"""
WITH {SESSION_ROWS_SQL}, {UNIQUE_LOOKUP_SQL},
visits AS (
  SELECT host, count(*) AS requests,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
  FROM session_rows GROUP BY host, session_no
)
SELECT u.country, count(*)::BIGINT AS sessions, avg(v.requests) AS avg_requests,
       avg(v.seconds) AS avg_seconds
FROM visits v JOIN unique_lookup u USING (host) GROUP BY u.country
"""


def url_transitions(log: DataFrame) -> DataFrame:
    """How often visitors go from one URL to the next within a visit."""
    return transitions(_visit_rows(log))


URL_TRANSITIONS_SQL = f"""
WITH {SESSION_ROWS_SQL}
SELECT prev_url AS from_url, url AS to_url, count(*)::BIGINT AS transitions
FROM session_rows WHERE is_new = 0 GROUP BY 1, 2
"""


def late_log_lines(log: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Lines whose request time is more than ``late_seconds`` behind the newest
    request time already seen in arrival (line_id) order."""
    rows = parse_access_log(log, ["event_time", "ingested_at"])
    seen = max_before(rows, "event_time", "max_seen")
    lag = seconds_between(F.col("max_seen"), F.col("event_time"))
    return (seen.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > late_seconds)
            .select("line_id", "event_time", "ingested_at", "max_seen", "lag_seconds"))


LATE_LOG_LINES_SQL = f"""
WITH {PARSED_LOG_SQL},
seen AS (
  SELECT line_id, event_time, ingested_at,
         max(event_time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_seen
  FROM parsed_log
)
SELECT line_id, event_time, ingested_at, max_seen,
       (epoch_us(max_seen) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM seen WHERE (epoch_us(max_seen) - epoch_us(event_time)) / 1e6 > 3600
"""


def entry_exit_urls(log: DataFrame) -> DataFrame:
    """Per URL: visits that start on it (entries) and visits that end on it
    (exits). A visit's last URL is that of its latest request (ties by
    line_id); one grouping per visit keeps both ends, so no visit is gathered
    whole."""
    order = F.struct("event_time", "line_id")
    ends = (session_rows(_visit_rows(log)).groupBy("host", "session_start")
            .agg(F.min_by("url", order).alias("first"), F.max_by("url", order).alias("last")))
    return (ends.select(F.explode(F.array(F.struct(F.col("first").alias("url"), F.lit(True).alias("entry")),
                                          F.struct(F.col("last").alias("url"), F.lit(False).alias("entry")))).alias("end"))
            .groupBy("end.url").agg(F.count_if("end.entry").alias("entries"),
                                    F.count_if(~F.col("end.entry")).alias("exits")))


ENTRY_EXIT_URLS_SQL = f"""
WITH {SESSION_ROWS_SQL},
ends AS (
  SELECT url, row_number() OVER (PARTITION BY host, session_no ORDER BY event_time DESC, line_id DESC) AS back
  FROM session_rows
),
entries AS (SELECT url, count(*) AS entries FROM session_rows WHERE is_new = 1 GROUP BY url),
exits AS (SELECT url, count(*) AS exits FROM ends WHERE back = 1 GROUP BY url)
SELECT coalesce(e.url, x.url) AS url, coalesce(e.entries, 0)::BIGINT AS entries,
       coalesce(x.exits, 0)::BIGINT AS exits
FROM entries e FULL JOIN exits x ON e.url = x.url
"""


def session_length_histogram(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Visits of labelled hosts per country label and length bucket.

    A visit of s seconds falls in bucket b = floor(log2(s + 1)), so bucket 0
    holds one-request and sub-second visits and bucket b starts at
    min_seconds = 2^b - 1. Per (country, bucket): visits and their mean
    requests.
    """
    seconds = seconds_between(F.col("session_end"), F.col("session_start"))
    bucket = F.floor(F.log2(seconds + F.lit(1.0))).cast("int")
    visits = sessionize_hosts(log).join(unique_lookup(lookup), "host")
    return (visits.groupBy("country", bucket.alias("length_bucket"))
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("requests").alias("avg_requests"))
            .select("country", "length_bucket",
                    (F.pow(F.lit(2.0), F.col("length_bucket")) - 1).alias("min_seconds"),
                    "visits", "avg_requests"))


SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSION_ROWS_SQL}, {UNIQUE_LOOKUP_SQL},
visits AS (
  SELECT host, count(*) AS requests,
         (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
  FROM session_rows GROUP BY host, session_no
)
SELECT u.country, floor(log2(v.seconds + 1))::INTEGER AS length_bucket,
       pow(2, floor(log2(v.seconds + 1))) - 1 AS min_seconds,
       count(*)::BIGINT AS visits, avg(v.requests) AS avg_requests
FROM visits v JOIN unique_lookup u USING (host) GROUP BY 1, 2, 3
"""


def referrer_to_landing_url(log: DataFrame) -> DataFrame:
    """Visits per (referring site, first URL of the visit). The site is the
    lower-cased host part of the first request's referrer ('' when the
    referrer has no '://'); visits whose first request has no referrer, or
    '-', count under NULL."""
    rows = parse_access_log(log, ["host", "event_time", "url", "referrer"])
    entries = session_rows(rows, carry=("referrer",)).where(F.col("prev_url").isNull())
    referrer = F.col("referrer")
    site = (F.when(referrer.isNull() | (referrer == "-"), F.lit(None).cast("string"))
            .when(referrer.contains("://"), F.lower(F.regexp_extract(referrer, r"^.*?://([^/?]*)", 1)))
            .otherwise(F.lit("")))
    return (entries.groupBy(site.alias("referrer_host"), F.col("url").alias("landing_url"))
            .agg(F.count(F.lit(1)).alias("visits")))


REFERRER_TO_LANDING_URL_SQL = f"""
WITH {SESSION_ROWS_SQL},
referrers AS (SELECT line_id, referrer FROM parsed_log)
SELECT CASE WHEN r.referrer IS NULL OR r.referrer = '-' THEN NULL
            WHEN position('://' IN r.referrer) > 0 THEN lower(regexp_extract(r.referrer, '^.*?://([^/?]*)', 1))
            ELSE '' END AS referrer_host,
       s.url AS landing_url, count(*)::BIGINT AS visits
FROM session_rows s JOIN referrers r USING (line_id)
WHERE s.is_new = 1
GROUP BY 1, 2
"""
