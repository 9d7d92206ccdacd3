"""Label changes, shared logs, arrival lags and stored blocks, worked out by hand."""

import datetime
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators.sequence import max_before
from loglens.plans.exports import export_pseudonymized_log, keyed_token
from loglens.plans.incremental import merge_label_history
from loglens.plans.lookups import requests_per_country_as_of, suggest_missing_labels
from loglens.plans.traffic import host_retention, ingest_lag_stats
from loglens.sources.sinks import read_grouped_report, write_grouped_report
from loglens.streaming.ingest import BLOCK_LINES, LogAppender

LOG = "line_id bigint, log_file string, ingested_at timestamp, line string"
UTC = datetime.timezone.utc


def at(day, hour=0, second=0, micros=0):
    return datetime.datetime(2024, 3, day, hour, 0, second, micros, tzinfo=UTC)


def request(host, time, user="-", url="/a"):
    return f'{host} - {user} [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 5'


def log_of(spark, requests):
    return spark.createDataFrame([(k, "f", arrived, line) for k, (arrived, line) in enumerate(requests)], LOG)


def batches_of(spark, rows):
    return spark.createDataFrame(rows, "host string, country string, received_at timestamp")


def test_merging_a_lookup_batch_again_adds_no_history(spark, scratch):
    rows = [("h", "B", at(1)), ("h", "A", at(1)), ("x", None, at(1)), ("h", "A", at(2)), ("h", "C", at(3)), ("x", "", at(3))]
    want = {("h", at(1).timestamp(), None, "B"), ("h", at(3).timestamp(), "B", "C"), ("x", at(3).timestamp(), None, "")}
    for _ in range(2):
        history = merge_label_history(batches_of(spark, rows), os.path.join(scratch, "store"))
        got = [tuple(r) for r in history.withColumn("received_at", F.unix_micros("received_at") / 1e6).collect()]
        assert len(got) == 3 and set(got) == want


def test_requests_count_for_the_label_of_their_time(spark):
    log = log_of(spark, [(None, request("h", at(day))) for day in (1, 2, 3, 4)])
    batches = batches_of(spark, [("h", "A", at(2)), ("h", "A", at(3)), ("h", "B", at(4))])
    assert {tuple(r) for r in requests_per_country_as_of(log, batches).collect()} == {("A", 2, 2), ("B", 1, 0)}


def test_labels_come_from_the_same_network(spark):
    log = log_of(spark, [(None, request(host, at(1))) for host in ("10.0.0.9", "new.a.org", "new.a.org", "alone", "x.b.org")])
    lookup = spark.createDataFrame([("10.0.0.1", "P"), ("x.0.0", "Q"), ("b.a.org", "R"), ("c.a.org", "S"), ("d.b.org", "")],
                                   "host string, country string")
    assert {tuple(r) for r in suggest_missing_labels(log, lookup).collect()} == {
        ("10.0.0.9", 1, "P", 1, 1), ("new.a.org", 2, "S", 1, 2)}


def test_hosts_that_come_back(spark):
    log = log_of(spark, [(None, request(host, at(day))) for host, day in (("a", 1), ("b", 1), ("a", 1), ("a", 3), ("c", 3))])
    assert {(r.first_day.day, r.days_later, r.hosts, r.share) for r in host_retention(log).collect()} == {
        (1, 0, 2, 1.0), (1, 2, 1, 0.5), (3, 0, 1, 1.0)}


def test_median_lag_is_exact_within_a_second(spark):
    lags = [(5, 0), (2, 30), (2, 10), (2, 20), (1, 0), (9, 0)]
    log = log_of(spark, [(at(1, 5, second, micros), request("h", at(1, 5))) for second, micros in lags])
    assert [tuple(r)[1:] for r in ingest_lag_stats(log).collect()] == [(6, 2.00002, 9.0, 0)]


def test_shared_log_names_nobody(spark, scratch):
    key, target = b"a made-up key for this test", os.path.join(scratch, "shared")
    log = log_of(spark, [(None, request("h", at(1), "ann", "/p?q=ann")), (None, request("h", at(1)))])
    export_pseudonymized_log(log, spark.createDataFrame([("h", "A")], "host string, country string"), target, key)
    rows = spark.read.parquet(target).orderBy("line_id").collect()
    host, user = (hmac.new(key, text, hashlib.sha256).hexdigest() for text in (b"host h", b"user ann"))
    assert [(r.host_token, r.user_token, r.country, r.path) for r in rows] == [(host, user, "A", "/p"), (host, None, "A", "/a")]
    with pytest.raises(ValueError, match="16 bytes"):
        keyed_token(F.col("host"), b"short")


def test_labels_of_any_length_name_folders(spark, scratch):
    labels = ["", "a/b, c", "é" * 50, "x" * 99, "x" * 100, "y" * 600, None]
    rows = [(label, n) for label in labels for n in (2, 3, 1)]
    target = os.path.join(scratch, "grouped")
    write_grouped_report(spark.createDataFrame(rows, "label_text string, n int"), "label_text", ["n"], [F.col("n").desc()], target)
    got = [(r.label_text, int(r.line)) for r in read_grouped_report(spark, target, "label_text").collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_old_repeat_is_looked_up_in_its_own_block(spark, scratch):
    appender = LogAppender(os.path.join(scratch, "log"))
    batches = [[0, 1], [BLOCK_LINES, BLOCK_LINES + 1], [5 * BLOCK_LINES, 1, 5 * BLOCK_LINES], [1, 2]]
    for number, ids in enumerate(batches):
        appender.append(spark.createDataFrame([(k, "f", None, "x") for k in ids], LOG), number)
    assert sorted(r.line_id for r in appender.table(spark).collect()) == [0, 1, 2, BLOCK_LINES, BLOCK_LINES + 1, 5 * BLOCK_LINES]
    assert sorted({r.block for r in appender.stored(spark).select("block").collect()}) == [0, 1, 5]


def test_running_maxima_over_many_blocks(spark):
    rows = [(k, (k * 37) % 101) for k in range(60)]
    found = max_before(spark.createDataFrame(rows, "line_id bigint, v int"), "v", "m", block_size=4, most_blocks=5)
    assert {r.line_id: r.m for r in found.collect()} == {k: max((v for _, v in rows[:k]), default=None) for k, _ in rows}
