"""The table operators run as standalone jobs over the input tables, with the
DuckDB statements of what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.logline import has_host, host_of
from loglens.operators.aggregates import count_by, sum_by
from loglens.operators.logs import distinct_requests, request_hosts, request_rejects
from loglens.operators.lookup import attach_country, host_counts_with_country
from loglens.operators.ordering import with_position, within_group_order
from loglens.operators.records import message_records
from loglens.operators.sets import cogroup_rows, tagged_union
from loglens.plans.reports import (
    LOG_REQUESTS_SQL,
    MESSAGE_RECORDS_SQL,
    REQUEST_HOSTS_SQL,
    UNIQUE_LOOKUP_SQL,
    WORDS_SQL,
    country_url_counts,
    requests_per_host,
)
from loglens.sources.sinks import read_clustered_report, write_clustered_report


def attached_requests(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """(line_id, host, url, country): each well-formed, labelled line_id once."""
    return attach_country(distinct_requests(log), lookup).select("line_id", "host", "url", "country")


ATTACH_COUNTRY_SQL = f"""
WITH {LOG_REQUESTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT DISTINCT r.line_id, r.host, r.url, u.country
FROM log_requests r JOIN unique_lookup u USING (host)
"""

LOG_REQUESTS_ROWS_SQL = f"WITH {LOG_REQUESTS_SQL} SELECT line_id, host, url FROM log_requests"

LOG_HOSTS_SQL = """
SELECT line_id, split_part(line, ' ', 1) AS host FROM access_log
WHERE line IS NOT NULL AND NOT regexp_full_match(line, ' +')
"""

MESSAGE_RECORDS_ROWS_SQL = f"WITH {MESSAGE_RECORDS_SQL} SELECT line_id, user_id, message FROM message_records"

TOKENIZE_SQL = f"WITH {WORDS_SQL} SELECT line_id, word FROM words"

DROP_UNKNOWN_SQL = """
SELECT host, country FROM host_country WHERE country IS DISTINCT FROM 'Unknown Location'
"""

UNIQUE_LOOKUP_ROWS_SQL = f"WITH {UNIQUE_LOOKUP_SQL} SELECT host, country FROM unique_lookup"


def host_counts(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """(host, country, requests) for each labelled host with requests."""
    return host_counts_with_country(request_hosts(log), lookup)


HOST_COUNTS_WITH_COUNTRY_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT r.host, u.country, count(*)::BIGINT AS requests
FROM request_hosts r JOIN unique_lookup u USING (host)
GROUP BY r.host, u.country
"""


def user_message_parts(users: DataFrame, lines: DataFrame) -> list:
    """User records tagged 'A' and parsed messages tagged 'B', keyed by user id."""
    return [(users, "user_id", "A", "name"), (message_records(lines), "user_id", "B", "message")]


def cogrouped_users(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Users and messages co-grouped by id (key, tag, payload)."""
    return cogroup_rows(user_message_parts(users, lines))


def tagged_users(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Users and messages in one tagged table (key, tag, payload)."""
    return tagged_union(user_message_parts(users, lines))


TAGGED_USERS_SQL = f"""
WITH {MESSAGE_RECORDS_SQL}
SELECT user_id AS key, 'A' AS tag, name AS payload FROM users
UNION ALL
SELECT user_id AS key, 'B' AS tag, message AS payload FROM message_records
"""


def lines_per_log_file(log: DataFrame) -> DataFrame:
    """Distinct delivered line_ids per log file (malformed lines included)."""
    return count_by(log.select("line_id", "log_file").distinct(), "log_file", "lines")


COUNT_BY_SQL = """
SELECT log_file, count(DISTINCT line_id)::BIGINT AS lines FROM access_log GROUP BY log_file
"""


def country_totals(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-host counts rolled up to per-country totals (row order open)."""
    return sum_by(host_counts(log, lookup), "country", "requests")


SUM_BY_SQL = f"""
WITH {REQUEST_HOSTS_SQL}, {UNIQUE_LOOKUP_SQL}
SELECT u.country, count(*)::BIGINT AS requests
FROM request_hosts r JOIN unique_lookup u USING (host) GROUP BY u.country
"""


def country_url_pairs(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Requests per (country, url), 'Unknown Location' kept (row order open)."""
    return country_url_counts(log, lookup, keep_unknown=True)


COUNT_BY_PAIR_SQL = f"""
WITH {LOG_REQUESTS_SQL}, {UNIQUE_LOOKUP_SQL},
requests AS (SELECT DISTINCT line_id, host, url FROM log_requests)
SELECT u.country, r.url, count(*)::BIGINT AS requests
FROM requests r JOIN unique_lookup u USING (host) GROUP BY u.country, r.url
"""


def users_by_id(users: DataFrame) -> DataFrame:
    """User records in id order with their position (ties by name, NULL first)."""
    order = [F.col("user_id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    return with_position(users.select("user_id", "name"), order)


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY user_id, name NULLS FIRST)::BIGINT AS position, user_id, name
FROM users
"""


def hosts_by_requests(log: DataFrame) -> DataFrame:
    """Hosts ranked by requests, largest first, with their position."""
    return with_position(requests_per_host(log), [F.col("requests").desc(), F.col("host").asc()])


SORT_BY_COUNT_SQL = f"""
WITH {REQUEST_HOSTS_SQL},
counts AS (SELECT host, count(*)::BIGINT AS requests FROM request_hosts GROUP BY host)
SELECT row_number() OVER (ORDER BY requests DESC, host)::BIGINT AS position, host, requests
FROM counts
"""


def country_urls_in_order(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-country URL counts ('Unknown Location' kept) in country-then-count
    order, with their position."""
    return with_position(country_url_pairs(log, lookup), within_group_order("country", "url", "requests"))


SORT_WITHIN_GROUP_SQL = f"""
WITH pairs AS ({COUNT_BY_PAIR_SQL})
SELECT row_number() OVER (ORDER BY country, requests DESC, url)::BIGINT AS position,
       country, url, requests
FROM pairs
"""


def country_urls_clustered(log: DataFrame, lookup: DataFrame, path: str, n: int = 8) -> DataFrame:
    """Per-country URL counts written as ``n`` files at ``path``, each country
    in one file, and read back with the number of the file holding each row."""
    write_clustered_report(country_url_pairs(log, lookup), "country", "url", "requests", n, path)
    return read_clustered_report(log.sparkSession, path, "country", "url", "requests")


def host_lookup_and_requests(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """The lookup rows and the distinct requests in one table keyed by host:
    (host, 'country', label) and (host, 'request', line)."""
    line = F.col("line")
    requests = (log.where(has_host(line))
                .select("line_id", host_of(line).alias("host"), "line")
                .distinct())
    return tagged_union([(lookup, "host", "country", "country"), (requests, "host", "request", "line")])


READ_SOURCES_SQL = """
SELECT host AS key, 'country' AS tag, country AS payload FROM host_country
UNION ALL
SELECT DISTINCT ON (line_id) split_part(line, ' ', 1) AS key, 'request' AS tag, line AS payload
FROM access_log WHERE line IS NOT NULL AND NOT regexp_full_match(line, ' +')
"""

def url_report_quarantine(log: DataFrame) -> DataFrame:
    """Distinct log lines the URL report cannot read (NULL, no quoted request,
    or a one-piece request), with their line_id and log file."""
    return request_rejects(log).distinct()


URL_REPORT_QUARANTINE_SQL = """
SELECT DISTINCT line_id, log_file, line FROM access_log
WHERE line IS NULL OR string_split(rtrim(split_part(line, '"', 2), ' '), ' ')[2] IS NULL
"""

DEDUPE_ACCESS_LOG_SQL = """
SELECT DISTINCT line_id, log_file, ingested_at, line FROM access_log
"""
