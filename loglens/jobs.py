"""Every job as ``job(spark, folder)``: reads the tables it needs from a folder
of Parquet tables (see ``loglens.sources.tables``) and returns the result
DataFrame, lazily unless the job has to write and read back files."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import logs as log_ops
from loglens.operators import lookup as lookup_ops
from loglens.operators.records import message_records as _message_records
from loglens.operators.text import tokenize as _tokenize
from loglens.plans import (activity, approx, exports, graph, incremental, lookups, models, periodic, phrases, rankings, related,
                           reports, restated, stages, stores, templates, traffic, users as user_plans, visits, words)
from loglens.session import scratch_folder
from loglens.sources import tables as t


# The five reports.

def requests_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per country label, busiest first."""
    return reports.requests_per_country(t.access_log(spark, folder), t.host_country(spark, folder))


def urls_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (country, url) without 'Unknown Location', by country then
    busiest URL; unreadable log lines are stored beside the counts."""
    stored = scratch_folder(spark, "url-counts")
    stores.store_url_counts(t.access_log(spark, folder), stored)
    return reports.urls_per_country(stores.read_url_counts(spark, stored), t.host_country(spark, folder))


def user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """User records and valid messages under their ids, ordered by id."""
    return reports.user_messages(t.users(spark, folder), t.message_lines(spark, folder))


def requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client host, ordered by host."""
    return reports.requests_per_host(t.access_log(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word of the free text, ordered by word."""
    return reports.word_count(t.text_lines(spark, folder))


# Table operators as standalone jobs.

def log_requests(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, host, url) for every delivered line with a well-formed request;
    the other lines are stored in a quarantine table with their line_id."""
    log = t.access_log(spark, folder)
    stores.quarantine_request_rejects(log, scratch_folder(spark, "request-quarantine"))
    return log_ops.log_requests(log)


def log_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, host) for every delivered line that has a host."""
    return log_ops.log_hosts(t.access_log(spark, folder))


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, user_id, message) of the valid message lines."""
    return _message_records(t.message_lines(spark, folder))


def message_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Message lines the parser drops, with their field counts, as stored in
    a quarantine table."""
    return stores.quarantine_message_rejects(t.message_lines(spark, folder),
                                             scratch_folder(spark, "message-quarantine"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, word) for every token of the free text."""
    return _tokenize(t.text_lines(spark, folder), "text", ["line_id"])


def drop_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup entries except those labelled exactly 'Unknown Location'."""
    return lookup_ops.drop_unknown(t.host_country(spark, folder).select("host", "country"))


def unique_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One label per host: the greatest non-NULL label in byte order."""
    return lookup_ops.unique_lookup(t.host_country(spark, folder))


def attach_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each well-formed, labelled request with its country label."""
    return stages.attached_requests(t.access_log(spark, folder), t.host_country(spark, folder))


def host_counts_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """(host, country, requests) for labelled hosts with requests."""
    return stages.host_counts(t.access_log(spark, folder), t.host_country(spark, folder))


def cogroup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Users and parsed messages co-grouped by user id."""
    return stages.cogrouped_users(t.users(spark, folder), t.message_lines(spark, folder))


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Users and parsed messages in one tagged table."""
    return stages.tagged_users(t.users(spark, folder), t.message_lines(spark, folder))


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct delivered lines per log file."""
    return stages.lines_per_log_file(t.access_log(spark, folder))


def sum_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host request counts rolled up per country."""
    return stages.country_totals(t.access_log(spark, folder), t.host_country(spark, folder))


def count_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (country, url), 'Unknown Location' kept."""
    return stages.country_url_pairs(t.access_log(spark, folder), t.host_country(spark, folder))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """User records in id order, numbered."""
    return stages.users_by_id(t.users(spark, folder))


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts by request count, largest first, numbered."""
    return stages.hosts_by_requests(t.access_log(spark, folder))


def sort_within_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country URL counts in country-then-count order, numbered."""
    return stages.country_urls_in_order(t.access_log(spark, folder), t.host_country(spark, folder))


def cluster_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country URL counts written as 8 files, each country in one, read back."""
    return stages.country_urls_clustered(t.access_log(spark, folder), t.host_country(spark, folder),
                                         scratch_folder(spark, "clustered"), 8)


def read_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup and the raw log in one table keyed by host."""
    return stages.host_lookup_and_requests(t.access_log(spark, folder), t.host_country(spark, folder))


def url_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines the URL report cannot read, with their line_id."""
    return stages.url_report_quarantine(t.access_log(spark, folder))


def dedupe_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with one row per line_id."""
    return log_ops.dedupe_access_log(t.access_log(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request records, one per line_id of a well-formed line, stored
    partitioned by UTC event date (other lines go to a quarantine table) and
    read back."""
    table = scratch_folder(spark, "typed-log")
    stores.store_parsed_log(t.access_log(spark, folder), table, scratch_folder(spark, "log-quarantine"))
    return stores.read_parsed_log(spark, table)


def malformed_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that are not log records, with the first problem, as
    stored in a quarantine table."""
    return stores.quarantine_malformed_lines(t.access_log(spark, folder), scratch_folder(spark, "log-quarantine"))


# Analyses of the typed records.

def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct hosts per UTC hour of request time."""
    return traffic.hourly_requests(t.access_log(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per HTTP status."""
    return traffic.status_counts(t.access_log(spark, folder))


def method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per HTTP method."""
    return traffic.method_counts(t.access_log(spark, folder))


def error_rate_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Error share of each URL's requests."""
    return traffic.error_rate_per_url(t.access_log(spark, folder))


def path_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL path, query string removed."""
    return traffic.path_requests(t.access_log(spark, folder))


def bytes_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and response bytes per country label."""
    return traffic.bytes_per_country(t.access_log(spark, folder), t.host_country(spark, folder))


def requests_per_country_day(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per country label and UTC day."""
    return traffic.requests_per_country_day(t.access_log(spark, folder), t.host_country(spark, folder))


def robot_traffic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of requests made by hosts labelled 'Robot'."""
    return traffic.robot_traffic_share_daily(t.access_log(spark, folder), t.host_country(spark, folder))


def rolling_7day_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests per country label with trailing seven-day totals."""
    daily = traffic.requests_per_country_day(t.access_log(spark, folder), t.host_country(spark, folder))
    return traffic.rolling_7day_requests(daily)


def peak_hour_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest UTC hour of day per country label."""
    return traffic.peak_hour_per_country(t.access_log(spark, folder), t.host_country(spark, folder))


def host_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last request time, requests and active days per host."""
    return traffic.host_activity_span(t.access_log(spark, folder))


def url_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last request time, requests and hosts per URL."""
    return traffic.url_first_last_seen(t.access_log(spark, folder))


def daily_new_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Active and first-seen hosts per UTC day."""
    return traffic.daily_new_hosts(t.access_log(spark, folder))


def referrer_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct URLs per referring site."""
    return traffic.referrer_host_counts(t.access_log(spark, folder))


def user_agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct hosts per user agent."""
    return traffic.user_agent_counts(t.access_log(spark, folder))


def host_kind_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and hosts by host kind: IPv4 address, name or empty."""
    return traffic.host_kind_requests(t.access_log(spark, folder))


def host_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the hosts first seen on each day, how many came back how many days later."""
    return traffic.host_retention(t.access_log(spark, folder))


def suggest_missing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels for hosts the lookup lacks, from labelled hosts of the same network."""
    return lookups.suggest_missing_labels(t.access_log(spark, folder), t.host_country(spark, folder))


def requests_per_country_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per label the host had at the time, and those relabelled since."""
    return lookups.requests_per_country_as_of(t.access_log(spark, folder), t.lookup_batches(spark, folder))


def ingest_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: lines, median and largest lag, late lines."""
    return traffic.ingest_lag_stats(t.access_log(spark, folder))


def request_spike_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a host's requests far exceed its usual hourly level."""
    return traffic.request_spike_hosts(t.access_log(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links that lead visitors to URLs that are still missing."""
    return traffic.broken_links(t.access_log(spark, folder))


def periodic_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that call at a fixed interval, with their period."""
    return periodic.periodic_hosts(t.access_log(spark, folder))


# Lookup quality.

def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose lookup entries disagree, with all labels and the chosen one."""
    return lookups.lookup_conflicts(t.host_country(spark, folder))


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests the lookup can place, per log file and overall."""
    return lookups.lookup_coverage(t.access_log(spark, folder), t.host_country(spark, folder))


def unmatched_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Requesting hosts without a usable label."""
    return lookups.unmatched_hosts(t.access_log(spark, folder), t.host_country(spark, folder))


def idle_lookup_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup hosts that made no request."""
    return lookups.idle_lookup_hosts(t.access_log(spark, folder), t.host_country(spark, folder))


def lookup_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts without a label beside the lookup hosts one typing error away."""
    return lookups.lookup_typos(t.access_log(spark, folder), t.host_country(spark, folder))


def malformed_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The log lines that don't parse, summed up as templates of fixed and open pieces."""
    return templates.malformed_line_templates(t.access_log(spark, folder))


# Users and messages.

def orphan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose id has no user record."""
    return user_plans.orphan_messages(t.users(spark, folder), t.message_lines(spark, folder))


def users_without_messages(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that sent no valid message."""
    return user_plans.users_without_messages(t.users(spark, folder), t.message_lines(spark, folder))


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with several user records."""
    return user_plans.duplicate_user_ids(t.users(spark, folder))


def messages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per user id, with the user's name."""
    return user_plans.messages_per_user(t.users(spark, folder), t.message_lines(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a user sent more than once."""
    return user_plans.duplicate_messages(t.message_lines(spark, folder))


def message_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per user in the valid messages."""
    return user_plans.message_word_count(t.message_lines(spark, folder))


# Free text.

def words_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per document."""
    return words.words_per_source(t.text_lines(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs within lines."""
    return words.bigram_counts(t.text_lines(spark, folder))


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, lines and occurrences per word."""
    return words.word_document_frequency(t.text_lines(spark, folder))


def tfidf_top_words_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest tf-idf words of each document."""
    return words.tfidf_top_words_per_source(t.text_lines(spark, folder), 10)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a few common phrases, ranked, from a stored index."""
    index = scratch_folder(spark, "phrase-index")
    phrases.store_index(t.text_lines(spark, folder), index)
    return phrases.search_phrases(spark, index, phrases.PHRASES)


# Visits and arrival order.

def sessionize_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host visits split at more than 30 minutes of inactivity."""
    return visits.sessionize_hosts(t.access_log(spark, folder))


def session_stats_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, mean requests and mean length per country label."""
    return visits.session_stats_per_country(t.access_log(spark, folder), t.host_country(spark, folder))


def url_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive URL pairs within visits."""
    return visits.url_transitions(t.access_log(spark, folder))


def entry_exit_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Visits starting and ending on each URL."""
    return visits.entry_exit_urls(t.access_log(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per country label and length bucket."""
    return visits.session_length_histogram(t.access_log(spark, folder), t.host_country(spark, folder))


def referrer_to_landing_url(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per referring site and landing URL."""
    return visits.referrer_to_landing_url(t.access_log(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived more than an hour behind newer lines."""
    return visits.late_log_lines(t.access_log(spark, folder))


def urls_requested_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of URLs that at least one visit in a thousand holds together."""
    return related.urls_requested_together(t.access_log(spark, folder))


def concurrent_visits_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The most visits open at one instant of each UTC hour."""
    return activity.concurrent_visits_per_hour(t.access_log(spark, folder))


# Exports, written to a new folder below the shared checkpoint folder and read back.

def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup exported as tab-separated lines, read back as lines."""
    target = scratch_folder(spark, "write-report")
    exports.export_lookup(t.host_country(spark, folder), target)
    return exports.read_report_lines(spark, target)


def export_urls_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The URL-per-country report written as one folder per label, read back."""
    target = scratch_folder(spark, "urls-by-country")
    exports.export_urls_by_country(t.access_log(spark, folder), t.host_country(spark, folder), target)
    return exports.read_urls_by_country(spark, target)


def pseudonymized_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the request log that can be shared, written under a new random key
    and read back; ``export_pseudonymized_log`` takes a key that is to be kept."""
    target = scratch_folder(spark, "shared-log")
    exports.export_pseudonymized_log(t.access_log(spark, folder), t.host_country(spark, folder), target, secrets.token_bytes(32))
    return spark.read.parquet(target)


# Stored tables updated batch by batch.

def lookup_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a host's label while merging the lookup batches in time order."""
    return incremental.merge_label_history(t.lookup_batches(spark, folder), scratch_folder(spark, "label-history"))


def host_lookup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The host dimension after merging the lookup in four batches."""
    return incremental.merge_lookup_batches(t.host_country(spark, folder),
                                            scratch_folder(spark, "host-dimension"), 4)


def incremental_host_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-host totals after merging each arrival day."""
    return incremental.merge_daily_host_counts(t.access_log(spark, folder),
                                               scratch_folder(spark, "host-totals"))


def word_count_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals after merging the text in six line ranges."""
    return incremental.merge_word_batches(t.text_lines(spark, folder),
                                          scratch_folder(spark, "word-totals"), 6)


def country_totals_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Request totals per label after each lookup batch, and over everything received."""
    return restated.country_totals_restated(t.access_log(spark, folder), t.lookup_batches(spark, folder),
                                            scratch_folder(spark, "restated-totals"))


def distinct_hosts_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts over every range of days, from stored daily sketches."""
    store = scratch_folder(spark, "daily-hosts")
    activity.summarize_days(t.access_log(spark, folder), store)
    return activity.distinct_hosts_any_range(spark, store)


def daily_country_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The per-country daily report after refreshing every day present."""
    target = scratch_folder(spark, "country-days")
    incremental.refresh_country_days(t.access_log(spark, folder), t.host_country(spark, folder), target)
    return incremental.read_country_days(spark, target)


# Sketches, graph and models.

def approx_distinct_hosts_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct requesting hosts per country label."""
    return approx.approx_distinct_hosts_per_country(t.access_log(spark, folder), t.host_country(spark, folder))


def approx_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per country label."""
    return approx.approx_bytes_quantiles(t.access_log(spark, folder), t.host_country(spark, folder))


def heavy_hitter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs with at least one percent of all requests."""
    return approx.heavy_hitter_urls(t.access_log(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words."""
    return approx.approx_top_words(t.text_lines(spark, folder), 100)


def url_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the URL transition graph of visits."""
    return graph.pagerank(visits.url_transitions(t.access_log(spark, folder)))


def host_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts grouped into four behaviour clusters."""
    return models.host_behavior_clusters(t.access_log(spark, folder))


def robot_host_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Robot score and decision for every requesting host."""
    return models.robot_host_classifier(t.access_log(spark, folder), t.host_country(spark, folder))


# Rankings, shares and rollups.

def top_urls_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest URLs of each country label."""
    return rankings.top_urls_per_country(t.access_log(spark, folder), t.host_country(spark, folder), 10)


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred busiest hosts with their labels."""
    return rankings.top_hosts(t.access_log(spark, folder), t.host_country(spark, folder), 100)


def url_rank_within_country(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of each URL within its country label."""
    return rankings.url_rank_within_country(t.access_log(spark, folder), t.host_country(spark, folder))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each country label's share of matched requests."""
    return rankings.country_share(t.access_log(spark, folder), t.host_country(spark, folder))


def country_url_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """URL counts per country with subtotals and a grand total."""
    return rankings.country_url_rollup(t.access_log(spark, folder), t.host_country(spark, folder))


def distinct_hosts_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requesting hosts per country label."""
    return rankings.distinct_hosts_per_country(t.access_log(spark, folder), t.host_country(spark, folder))
