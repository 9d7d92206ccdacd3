"""Each job against its DuckDB statement, at sf0.01, as multisets of rows."""

import os

import pytest

from loglens import jobs
from loglens.plans import (activity, exports, incremental, lookups, rankings, related, reports, restated, stages, templates,
                           traffic, users, visits, words)
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = [
    (jobs.log_requests, stages.LOG_REQUESTS_ROWS_SQL),
    (jobs.log_hosts, stages.LOG_HOSTS_SQL),
    (jobs.message_records, stages.MESSAGE_RECORDS_ROWS_SQL),
    (jobs.tokenize, stages.TOKENIZE_SQL),
    (jobs.drop_unknown, stages.DROP_UNKNOWN_SQL),
    (jobs.unique_lookup, stages.UNIQUE_LOOKUP_ROWS_SQL),
    (jobs.attach_country, stages.ATTACH_COUNTRY_SQL),
    (jobs.host_counts_with_country, stages.HOST_COUNTS_WITH_COUNTRY_SQL),
    (jobs.tagged_union, stages.TAGGED_USERS_SQL),
    (jobs.cogroup_rows, stages.TAGGED_USERS_SQL),
    (jobs.count_by, stages.COUNT_BY_SQL),
    (jobs.sum_by, stages.SUM_BY_SQL),
    (jobs.count_by_pair, stages.COUNT_BY_PAIR_SQL),
    (jobs.sort_by_key, stages.SORT_BY_KEY_SQL),
    (jobs.sort_by_count, stages.SORT_BY_COUNT_SQL),
    (jobs.sort_within_group, stages.SORT_WITHIN_GROUP_SQL),
    (jobs.read_sources, stages.READ_SOURCES_SQL),
    (jobs.dedupe_access_log, stages.DEDUPE_ACCESS_LOG_SQL),
    (jobs.url_report_quarantine, stages.URL_REPORT_QUARANTINE_SQL),
    (jobs.write_report, exports.WRITE_REPORT_SQL),
    (jobs.export_urls_by_country, reports.URLS_PER_COUNTRY_SQL),
    (jobs.host_lookup_merge, stages.UNIQUE_LOOKUP_ROWS_SQL),
    (jobs.incremental_host_counts_merge, reports.REQUESTS_PER_HOST_SQL),
    (jobs.word_count_incremental, reports.WORD_COUNT_SQL),
    (jobs.daily_country_report_refresh, traffic.REQUESTS_PER_COUNTRY_DAY_SQL),
    (jobs.parse_access_log, traffic.PARSE_ACCESS_LOG_SQL),
    (jobs.hourly_requests, traffic.HOURLY_REQUESTS_SQL),
    (jobs.status_counts, traffic.STATUS_COUNTS_SQL),
    (jobs.method_counts, traffic.METHOD_COUNTS_SQL),
    (jobs.error_rate_per_url, traffic.ERROR_RATE_PER_URL_SQL),
    (jobs.path_requests, traffic.PATH_REQUESTS_SQL),
    (jobs.bytes_per_country, traffic.BYTES_PER_COUNTRY_SQL),
    (jobs.requests_per_country_day, traffic.REQUESTS_PER_COUNTRY_DAY_SQL),
    (jobs.robot_traffic_share_daily, traffic.ROBOT_TRAFFIC_SHARE_DAILY_SQL),
    (jobs.rolling_7day_requests, traffic.ROLLING_7DAY_REQUESTS_SQL),
    (jobs.peak_hour_per_country, traffic.PEAK_HOUR_PER_COUNTRY_SQL),
    (jobs.host_activity_span, traffic.HOST_ACTIVITY_SPAN_SQL),
    (jobs.url_first_last_seen, traffic.URL_FIRST_LAST_SEEN_SQL),
    (jobs.daily_new_hosts, traffic.DAILY_NEW_HOSTS_SQL),
    (jobs.referrer_host_counts, traffic.REFERRER_HOST_COUNTS_SQL),
    (jobs.user_agent_counts, traffic.USER_AGENT_COUNTS_SQL),
    (jobs.host_kind_requests, traffic.HOST_KIND_REQUESTS_SQL),
    (jobs.ingest_lag_stats, traffic.INGEST_LAG_STATS_SQL),
    (jobs.host_retention, traffic.HOST_RETENTION_SQL),
    (jobs.suggest_missing_labels, lookups.SUGGEST_MISSING_LABELS_SQL),
    (jobs.requests_per_country_as_of, lookups.REQUESTS_PER_COUNTRY_AS_OF_SQL),
    (jobs.lookup_label_history, incremental.LOOKUP_LABEL_HISTORY_SQL),
    (jobs.request_spike_hosts, traffic.REQUEST_SPIKE_HOSTS_SQL),
    (jobs.lookup_conflicts, lookups.LOOKUP_CONFLICTS_SQL),
    (jobs.lookup_coverage, lookups.LOOKUP_COVERAGE_SQL),
    (jobs.unmatched_hosts, lookups.UNMATCHED_HOSTS_SQL),
    (jobs.idle_lookup_hosts, lookups.IDLE_LOOKUP_HOSTS_SQL),
    (jobs.orphan_messages, users.ORPHAN_MESSAGES_SQL),
    (jobs.users_without_messages, users.USERS_WITHOUT_MESSAGES_SQL),
    (jobs.duplicate_user_ids, users.DUPLICATE_USER_IDS_SQL),
    (jobs.messages_per_user, users.MESSAGES_PER_USER_SQL),
    (jobs.duplicate_messages, users.DUPLICATE_MESSAGES_SQL),
    (jobs.message_word_count, users.MESSAGE_WORD_COUNT_SQL),
    (jobs.message_line_rejects, users.MESSAGE_LINE_REJECTS_SQL),
    (jobs.words_per_source, words.WORDS_PER_SOURCE_SQL),
    (jobs.bigram_counts, words.BIGRAM_COUNTS_SQL),
    (jobs.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (jobs.tfidf_top_words_per_source, words.TFIDF_TOP_WORDS_PER_SOURCE_SQL),
    (jobs.sessionize_hosts, visits.SESSIONIZE_HOSTS_SQL),
    (jobs.session_stats_per_country, visits.SESSION_STATS_PER_COUNTRY_SQL),
    (jobs.url_transitions, visits.URL_TRANSITIONS_SQL),
    (jobs.late_log_lines, visits.LATE_LOG_LINES_SQL),
    (jobs.entry_exit_urls, visits.ENTRY_EXIT_URLS_SQL),
    (jobs.session_length_histogram, visits.SESSION_LENGTH_HISTOGRAM_SQL),
    (jobs.referrer_to_landing_url, visits.REFERRER_TO_LANDING_URL_SQL),
    (jobs.broken_links, traffic.BROKEN_LINKS_SQL),
    (jobs.lookup_typos, lookups.LOOKUP_TYPOS_SQL),
    (jobs.malformed_line_templates, templates.MALFORMED_LINE_TEMPLATES_SQL),
    (jobs.urls_requested_together, related.URLS_REQUESTED_TOGETHER_SQL),
    (jobs.concurrent_visits_per_hour, activity.CONCURRENT_VISITS_PER_HOUR_SQL),
    (jobs.country_totals_restated, restated.COUNTRY_TOTALS_RESTATED_SQL),
    (jobs.top_urls_per_country, rankings.TOP_URLS_PER_COUNTRY_SQL),
    (jobs.top_hosts, rankings.TOP_HOSTS_SQL),
    (jobs.url_rank_within_country, rankings.URL_RANK_WITHIN_COUNTRY_SQL),
    (jobs.country_share, rankings.COUNTRY_SHARE_SQL),
    (jobs.country_url_rollup, rankings.COUNTRY_URL_ROLLUP_SQL),
    (jobs.distinct_hosts_per_country, rankings.DISTINCT_HOSTS_PER_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).fetchall())


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    """The same comparisons on a copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_dir), odd_duck.sql(sql).fetchall())


def test_malformed_lines_match_sql(spark, sf_dir, duck):
    got = jobs.malformed_log_lines(spark, sf_dir).select("line_id", "log_file", "line")
    assert_same_rows(got, duck.sql(traffic.MALFORMED_LINE_IDS_SQL).fetchall())


def test_typed_log_is_stored_by_event_date(spark, sf_dir, scratch):
    from loglens.plans import stores
    from loglens.sources import tables
    table = os.path.join(scratch, "typed")
    stores.store_parsed_log(tables.access_log(spark, sf_dir), table, os.path.join(scratch, "bad"))
    days = sorted(d for d in os.listdir(table) if d.startswith("event_date="))
    assert days and days[0].startswith("event_date=2024-")
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("line_id").distinct().count()


def test_analyses_run_on_the_stored_typed_log(spark, sf_dir, scratch):
    from loglens.plans import stores, traffic, visits
    from loglens.sources import tables
    log = tables.access_log(spark, sf_dir)
    table = os.path.join(scratch, "typed")
    stores.store_parsed_log(log, table, os.path.join(scratch, "bad"))
    typed = stores.read_parsed_log(spark, table)
    for analysis in (traffic.hourly_requests, traffic.status_counts, traffic.error_rate_per_url,
                     visits.sessionize_hosts, visits.late_log_lines):
        assert sorted(map(tuple, analysis(typed).collect())) == sorted(map(tuple, analysis(log).collect()))
