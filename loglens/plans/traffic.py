"""Analyses of the typed request records (``parse_access_log``).

Every job starts from the parsed, deduplicated records and selects only the
columns it needs, so the deduplicating shuffle carries just those. Jobs that
need country labels aggregate per host (or per host and time bucket) first
and join the much smaller result to the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timecols import MICROS_PER_SECOND, utc_date, utc_hour_of_day, utc_hour_start
from loglens.operators.logs import parse_access_log, request_hosts
from loglens.operators.lookup import unique_lookup
from loglens.plans.reports import REQUEST_HOSTS_SQL, UNIQUE_LOOKUP_SQL
from loglens.session import materialize

ROBOT_LABEL = "Robot"

# DuckDB statement of the typed records; the regular expression is the same
# log-line grammar as loglens.functions.logline.LOG_RECORD_PATTERN.
PARSED_LOG_SQL = r"""
parsed_raw AS (
  SELECT line_id, log_file, ingested_at, line,
         regexp_extract(line,
           '^([^ "]+) ([^ "]+) ([^ "]+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$',
           ['host', 'ident', 'auth_user', 'ts', 'method', 'url', 'protocol', 'status', 'bytes', 'referrer', 'user_agent']) AS m
  FROM access_log
  WHERE regexp_full_match(line, '([^ "]+) ([^ "]+) ([^ "]+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?')
),
parsed_log AS (
  SELECT DISTINCT ON (line_id)
         line_id, log_file, ingested_at, m.host, m.ident, m.auth_user,
         try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S %z') AS event_time,
         m.method, m.url, m.protocol, m.status::INTEGER AS status,
         TRY_CAST(m.bytes AS BIGINT) AS bytes,
         CASE WHEN line LIKE '%"' THEN m.referrer END AS referrer,
         CASE WHEN line LIKE '%"' THEN m.user_agent END AS user_agent
  FROM parsed_raw
  WHERE try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
)"""

PARSE_ACCESS_LOG_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT line_id, log_file, ingested_at, host, ident, auth_user, event_time, method, url, protocol,
       status, bytes, referrer, user_agent
FROM parsed_log
"""

MALFORMED_LINE_IDS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT DISTINCT line_id, log_file, line FROM access_log
WHERE line_id NOT IN (SELECT line_id FROM parsed_log)
"""


def hourly_requests(log: DataFrame) -> DataFrame:
    """Requests and distinct hosts per UTC hour of request time."""
    rows = parse_access_log(log, ["event_time", "host"]).select(
        utc_hour_start(F.col("event_time")).alias("hour_start"), "host")
    return rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("requests"),
                                          F.countDistinct("host").alias("hosts"))


HOURLY_REQUESTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS requests,
       count(DISTINCT host)::BIGINT AS hosts
FROM parsed_log GROUP BY 1
"""


def status_counts(log: DataFrame) -> DataFrame:
    """Requests per HTTP status code."""
    return parse_access_log(log, ["status"]).groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


STATUS_COUNTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT status, count(*)::BIGINT AS requests FROM parsed_log GROUP BY status
"""


def method_counts(log: DataFrame) -> DataFrame:
    """Requests per HTTP method, case-sensitive."""
    return parse_access_log(log, ["method"]).groupBy("method").agg(F.count(F.lit(1)).alias("requests"))


METHOD_COUNTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT method, count(*)::BIGINT AS requests FROM parsed_log GROUP BY method
"""


def error_rate_per_url(log: DataFrame) -> DataFrame:
    """Per URL: requests, requests with status >= 400, and their share."""
    per_url = (parse_access_log(log, ["url", "status"]).groupBy("url")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(F.col("status") >= 400).alias("errors")))
    return per_url.withColumn("error_rate", F.col("errors") / F.col("requests"))


ERROR_RATE_PER_URL_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT url, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
       (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_rate
FROM parsed_log GROUP BY url
"""


def path_requests(log: DataFrame) -> DataFrame:
    """Requests per URL path (query string removed) and the distinct URLs behind it."""
    rows = parse_access_log(log, ["url"]).select(F.substring_index("url", "?", 1).alias("path"), "url")
    return rows.groupBy("path").agg(F.count(F.lit(1)).alias("requests"),
                                    F.countDistinct("url").alias("variants"))


PATH_REQUESTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT split_part(url, '?', 1) AS path, count(*)::BIGINT AS requests,
       count(DISTINCT url)::BIGINT AS variants
FROM parsed_log GROUP BY 1
"""


def bytes_per_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests and response bytes per country label (labelled hosts only)."""
    per_host = (parse_access_log(log, ["host", "bytes"]).groupBy("host")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")))
    return (per_host.join(unique_lookup(lookup), "host")
            .groupBy("country")
            .agg(F.sum("n").cast("bigint").alias("requests"),
                 F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes")))


BYTES_PER_COUNTRY_SQL = f"""
WITH {PARSED_LOG_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT u.country, count(*)::BIGINT AS requests, coalesce(sum(p.bytes), 0)::BIGINT AS bytes
FROM parsed_log p JOIN unique_lookup u USING (host) GROUP BY u.country
"""


def requests_per_country_day(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests per (country label, UTC day of the request's own time)."""
    per_host_day = (parse_access_log(log, ["host", "event_time"])
                    .select("host", utc_date(F.col("event_time")).alias("day"))
                    .groupBy("host", "day").agg(F.count(F.lit(1)).alias("n")))
    return (per_host_day.join(unique_lookup(lookup), "host")
            .groupBy("country", "day").agg(F.sum("n").cast("bigint").alias("requests")))


REQUESTS_PER_COUNTRY_DAY_SQL = f"""
WITH {PARSED_LOG_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT u.country, CAST(p.event_time AS DATE) AS day, count(*)::BIGINT AS requests
FROM parsed_log p JOIN unique_lookup u USING (host) GROUP BY 1, 2
"""


def robot_traffic_share_daily(log: DataFrame, lookup: DataFrame, label: str = ROBOT_LABEL) -> DataFrame:
    """Per UTC day: all requests, those by hosts labelled ``label``, and the share."""
    per_host_day = (parse_access_log(log, ["host", "event_time"])
                    .select("host", utc_date(F.col("event_time")).alias("day"))
                    .groupBy("host", "day").agg(F.count(F.lit(1)).alias("n")))
    robots = unique_lookup(lookup).where(F.col("country") == label).select("host", F.lit(True).alias("robot"))
    daily = (per_host_day.join(robots, "host", "left")
             .groupBy("day")
             .agg(F.sum("n").cast("bigint").alias("requests"),
                  F.coalesce(F.sum(F.when(F.col("robot"), F.col("n"))), F.lit(0)).cast("bigint")
                  .alias("robot_requests")))
    return daily.withColumn("robot_share", F.col("robot_requests") / F.col("requests"))


ROBOT_TRAFFIC_SHARE_DAILY_SQL = f"""
WITH {PARSED_LOG_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT CAST(p.event_time AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE u.country = 'Robot')::BIGINT AS robot_requests,
       (count(*) FILTER (WHERE u.country = 'Robot'))::DOUBLE / count(*) AS robot_share
FROM parsed_log p LEFT JOIN unique_lookup u USING (host) GROUP BY 1
"""


def rolling_7day_requests(daily: DataFrame) -> DataFrame:
    """Adds requests_7d: the country's requests over the trailing seven days.

    ``daily`` is (country, day, requests) with one row per active day. The
    window is partitioned by country and spans days, so a task holds one
    country's days, not its requests.
    """
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("country").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("country", "day", "requests",
                        F.sum("requests").over(trailing).cast("bigint").alias("requests_7d"))


ROLLING_7DAY_REQUESTS_SQL = f"""
WITH daily AS ({REQUESTS_PER_COUNTRY_DAY_SQL})
SELECT a.country, a.day, a.requests, sum(b.requests)::BIGINT AS requests_7d
FROM daily a JOIN daily b ON a.country = b.country AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.country, a.day, a.requests
"""


def peak_hour_per_country(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per country label, the UTC hour of day with the most requests (smallest on ties)."""
    per_host_hour = (parse_access_log(log, ["host", "event_time"])
                     .select("host", utc_hour_of_day(F.col("event_time")).alias("hour"))
                     .groupBy("host", "hour").agg(F.count(F.lit(1)).alias("n")))
    per_country_hour = (per_host_hour.join(unique_lookup(lookup), "host")
                        .groupBy("country", "hour").agg(F.sum("n").cast("bigint").alias("requests")))
    best = F.max(F.struct(F.col("requests"), (-F.col("hour")).alias("neg_hour")))
    return (per_country_hour.groupBy("country").agg(best.alias("b"))
            .select("country", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
                    F.col("b.requests").alias("requests")))


PEAK_HOUR_PER_COUNTRY_SQL = f"""
WITH {PARSED_LOG_SQL}, {UNIQUE_LOOKUP_SQL},
counts AS (
  SELECT u.country, hour(p.event_time) AS hour, count(*)::BIGINT AS requests
  FROM parsed_log p JOIN unique_lookup u USING (host) GROUP BY 1, 2
)
SELECT country, hour::INTEGER AS peak_hour, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY requests DESC, hour) AS rn FROM counts
) WHERE rn = 1
"""


def host_activity_span(log: DataFrame) -> DataFrame:
    """Per host: first and last request time, requests, distinct active UTC days."""
    rows = parse_access_log(log, ["host", "event_time"]).select("host", "event_time")
    return rows.groupBy("host").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(utc_date(F.col("event_time"))).alias("active_days"))


HOST_ACTIVITY_SPAN_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT host, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS requests,
       count(DISTINCT CAST(event_time AS DATE))::BIGINT AS active_days
FROM parsed_log GROUP BY host
"""


def url_first_last_seen(log: DataFrame) -> DataFrame:
    """Per URL: first and last request time, requests and distinct hosts."""
    rows = parse_access_log(log, ["url", "event_time", "host"]).select("url", "event_time", "host")
    return rows.groupBy("url").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("hosts"))


URL_FIRST_LAST_SEEN_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT url, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS requests,
       count(DISTINCT host)::BIGINT AS hosts
FROM parsed_log GROUP BY url
"""


def daily_new_hosts(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct active hosts and hosts seen for the first time."""
    host_days = (parse_access_log(log, ["host", "event_time"])
                 .select("host", utc_date(F.col("event_time")).alias("day"))
                 .distinct())
    # A host's first day comes from a window over its own active days (at most
    # one row per day), so the distinct host-days are computed only once.
    first_day = F.min("day").over(Window.partitionBy("host"))
    return (host_days.withColumn("_first", first_day)
            .groupBy("day").agg(F.count(F.lit(1)).alias("hosts"),
                                F.count_if(F.col("day") == F.col("_first")).alias("new_hosts")))


def host_retention(log: DataFrame) -> DataFrame:
    """Per day on which hosts were first seen: how many of them were active again
    so many days later, and their share of that day's new hosts."""
    host_days = (parse_access_log(log, ["host", "event_time"])
                 .select("host", utc_date(F.col("event_time")).alias("day"))
                 .distinct())
    returns = (host_days.select("day", F.min("day").over(Window.partitionBy("host")).alias("first_day"))
               .select("first_day", F.datediff("day", "first_day").alias("days_later"))
               .groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("hosts")))
    new_hosts = F.max(F.when(F.col("days_later") == 0, F.col("hosts"))).over(Window.partitionBy("first_day"))
    return returns.withColumn("share", F.col("hosts") / new_hosts)


HOST_RETENTION_SQL = f"""
WITH {PARSED_LOG_SQL},
days AS (SELECT DISTINCT host, date_trunc('day', event_time)::DATE AS day FROM parsed_log),
firsts AS (SELECT host, min(day) AS first_day FROM days GROUP BY host),
sizes AS (SELECT first_day, count(*) AS new_hosts FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*)::BIGINT AS hosts,
       count(*)::DOUBLE / any_value(new_hosts) AS share
FROM days JOIN firsts USING (host) JOIN sizes USING (first_day)
GROUP BY 1, 2
"""


DAILY_NEW_HOSTS_SQL = f"""
WITH {PARSED_LOG_SQL},
host_days AS (SELECT DISTINCT host, CAST(event_time AS DATE) AS day FROM parsed_log),
firsts AS (SELECT host, min(day) AS day FROM host_days GROUP BY host)
SELECT d.day, count(*)::BIGINT AS hosts,
       count(*) FILTER (WHERE f.day = d.day)::BIGINT AS new_hosts
FROM host_days d JOIN firsts f USING (host) GROUP BY d.day
"""


def referrer_host_counts(log: DataFrame) -> DataFrame:
    """Requests and distinct URLs per referring site (lower-cased host of the referrer)."""
    referrer = F.col("referrer")
    site = F.when(referrer.contains("://"),
                  F.lower(F.regexp_extract(referrer, r"^.*?://([^/?]*)", 1))).otherwise(F.lit(""))
    rows = (parse_access_log(log, ["referrer", "url"]).where(referrer.isNotNull() & (referrer != "-"))
            .select(site.alias("referrer_host"), "url"))
    return rows.groupBy("referrer_host").agg(F.count(F.lit(1)).alias("requests"),
                                             F.countDistinct("url").alias("urls"))


REFERRER_HOST_COUNTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT CASE WHEN position('://' IN referrer) > 0
            THEN lower(regexp_extract(referrer, '^.*?://([^/?]*)', 1)) ELSE '' END AS referrer_host,
       count(*)::BIGINT AS requests, count(DISTINCT url)::BIGINT AS urls
FROM parsed_log WHERE referrer IS NOT NULL AND referrer <> '-' GROUP BY 1
"""


def user_agent_counts(log: DataFrame) -> DataFrame:
    """Requests and distinct hosts per user-agent string."""
    rows = (parse_access_log(log, ["user_agent", "host"]).where(F.col("user_agent").isNotNull())
            .select("user_agent", "host"))
    return rows.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"),
                                          F.countDistinct("host").alias("hosts"))


USER_AGENT_COUNTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT user_agent, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts
FROM parsed_log WHERE user_agent IS NOT NULL GROUP BY user_agent
"""

# A dotted-quad IPv4 address: four decimal numbers 0 to 255, leading zeros allowed.
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def host_kind_requests(log: DataFrame) -> DataFrame:
    """Requests and distinct hosts for hosts written as IPv4 addresses ('ipv4'),
    as names ('name'), and the empty host ('empty')."""
    per_host = request_hosts(log).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    host = F.col("host")
    kind = F.when(host == "", "empty").when(host.rlike(IPV4_PATTERN), "ipv4").otherwise("name")
    return (per_host.groupBy(kind.alias("kind"))
            .agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("hosts")))


HOST_KIND_REQUESTS_SQL = f"""
WITH {REQUEST_HOSTS_SQL},
per_host AS (SELECT host, count(*) AS n FROM request_hosts GROUP BY host)
SELECT CASE WHEN host = '' THEN 'empty'
            WHEN regexp_full_match(host, '{_OCTET}\\.{_OCTET}\\.{_OCTET}\\.{_OCTET}') THEN 'ipv4'
            ELSE 'name' END AS kind,
       sum(n)::BIGINT AS requests, count(*)::BIGINT AS hosts
FROM per_host GROUP BY 1
"""


def ingest_lag_stats(log: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: lines, lower-median and largest lag from request
    to collector (seconds), and lines more than an hour late.

    The lags are stored once. Counts per whole second of lag tell which second
    holds an hour's median, and only the distinct lags within it are ordered.
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    lags = materialize(parse_access_log(log, ["ingested_at", "event_time"]).select(
        utc_hour_start(F.col("ingested_at")).alias("arrival_hour"), lag.alias("lag"),
        F.floor(lag / MICROS_PER_SECOND).alias("second")), "arrival-lags")
    seconds = lags.groupBy("arrival_hour", "second").agg(
        F.count(F.lit(1)).alias("n"), F.max("lag").alias("longest"),
        F.count_if(F.col("lag") > 3600 * MICROS_PER_SECOND).alias("late"))
    hour = Window.partitionBy("arrival_hour")
    earlier = hour.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    half = F.ceil(F.col("lines") / 2)
    median_seconds = seconds.select(
        "arrival_hour", "second", "n", F.sum("n").over(hour).alias("lines"), F.max("longest").over(hour).alias("max_lag"),
        F.sum("late").over(hour).alias("late_lines"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    ).where((F.col("before") < half) & (F.col("before") + F.col("n") >= half)).drop("n")
    values = (lags.join(materialize(median_seconds, "median-seconds"), ["arrival_hour", "second"])
              .groupBy("arrival_hour", "lines", "max_lag", "late_lines", "before", "lag").agg(F.count(F.lit(1)).alias("n")))
    reached = values.withColumn("reached", F.col("before") + F.sum("n").over(hour.orderBy("lag"))).where(F.col("reached") >= half)
    micros = F.lit(float(MICROS_PER_SECOND))
    return (reached.groupBy("arrival_hour", "lines", "max_lag", "late_lines").agg(F.min("lag").alias("median"))
            .select("arrival_hour", "lines", (F.col("median") / micros).alias("median_lag"),
                    (F.col("max_lag") / micros).alias("max_lag"), "late_lines"))


INGEST_LAG_STATS_SQL = f"""
WITH {PARSED_LOG_SQL},
lags AS (
  SELECT date_trunc('hour', ingested_at) AS arrival_hour,
         (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag
  FROM parsed_log
)
SELECT arrival_hour, count(*)::BIGINT AS lines, quantile_disc(lag, 0.5) AS median_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_lines
FROM lags GROUP BY arrival_hour
"""


def request_spike_hosts(log: DataFrame, min_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """(host, hour) cells whose request count exceeds the host's mean hourly
    count plus ``sigmas`` population standard deviations, for hosts active in
    at least ``min_hours`` hours."""
    hourly = (parse_access_log(log, ["host", "event_time"])
              .select("host", utc_hour_start(F.col("event_time")).alias("hour_start"))
              .groupBy("host", "hour_start").agg(F.count(F.lit(1)).alias("requests")))
    # Per-host statistics as windows over the host's active hours (at most one
    # row per hour), so the hourly counts are computed only once.
    per_host = Window.partitionBy("host")
    stats = hourly.select("host", "hour_start", "requests",
                          F.count(F.lit(1)).over(per_host).alias("_hours"),
                          F.avg("requests").over(per_host).alias("mean_requests"),
                          F.stddev_pop("requests").over(per_host).alias("stddev_requests"))
    return (stats.where((F.col("_hours") >= min_hours)
                        & (F.col("requests") > F.col("mean_requests") + sigmas * F.col("stddev_requests")))
            .select("host", "hour_start", "requests", "mean_requests", "stddev_requests"))


REQUEST_SPIKE_HOSTS_SQL = f"""
WITH {PARSED_LOG_SQL},
hourly AS (SELECT host, date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS requests
           FROM parsed_log GROUP BY 1, 2),
stats AS (SELECT host, count(*) AS hours, avg(requests) AS mean_requests,
                 stddev_pop(requests) AS stddev_requests
          FROM hourly GROUP BY host HAVING count(*) >= 24)
SELECT h.host, h.hour_start, h.requests, s.mean_requests, s.stddev_requests
FROM hourly h JOIN stats s USING (host)
WHERE h.requests > s.mean_requests + 3 * s.stddev_requests
"""


def broken_links(log: DataFrame) -> DataFrame:
    """Links to URLs that are still missing: per (referrer, url) the requests answered
    404 or 410, their hosts and the last of them. A URL counts as missing if its latest
    request (ties by line_id) was answered so. The log is grouped by link
    first; a URL's latest request is then found among its links."""
    gone = F.col("status").isin(404, 410)
    rows = parse_access_log(log, ["host", "event_time", "url", "status", "referrer"])
    by_host = rows.groupBy("url", "referrer", "host").agg(
        F.count_if(gone).alias("failed"), F.max(F.when(gone, F.col("event_time"))).alias("seen"),
        F.max(F.struct("event_time", "line_id", gone.alias("gone"))).alias("latest"))
    links = materialize(by_host.groupBy("url", "referrer").agg(
        F.sum("failed").alias("requests"), F.count_if(F.col("failed") > 0).alias("hosts"), F.max("seen").alias("last_seen"),
        F.max("latest").alias("latest")), "links")
    missing = links.groupBy("url").agg(F.max("latest").alias("latest")).where("latest.gone").select("url")
    linked = links.where((F.col("requests") > 0) & F.col("referrer").isNotNull() & ~F.col("referrer").isin("", "-"))
    return linked.join(missing, "url").select("referrer", "url", "requests", "hosts", "last_seen")


BROKEN_LINKS_SQL = f"""
WITH {PARSED_LOG_SQL},
missing AS (SELECT url FROM parsed_log GROUP BY url HAVING arg_max(status, (event_time, line_id)) IN (404, 410))
SELECT referrer, url, count(*)::BIGINT AS requests, count(DISTINCT host)::BIGINT AS hosts, max(event_time) AS last_seen
FROM parsed_log JOIN missing USING (url)
WHERE status IN (404, 410) AND referrer IS NOT NULL AND referrer NOT IN ('', '-') GROUP BY referrer, url
"""
