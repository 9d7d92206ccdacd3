"""Values and rows at the edge of what a job accepts, with hand-worked results."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators.lookup import attach_country
from loglens.operators.logs import log_hosts, malformed_log_lines, parse_access_log, request_hosts
from loglens.plans.exports import read_report_lines
from loglens.plans.graph import pagerank
from loglens.plans.stores import read_parsed_log, store_parsed_log
from loglens.plans.words import bigram_counts, word_document_frequency
from loglens.sources.sinks import write_report
from loglens.sources.versioned import COMPACT_AFTER, MergedTable
from loglens.streaming import windows

LOG = "line_id bigint, log_file string, ingested_at timestamp, line string"


def log_of(spark, lines):
    return spark.createDataFrame([(i, "f", None, line) for i, line in enumerate(lines)], LOG)


def record(host, time, size="5"):
    return f'{host} - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" 200 {size}'


NOON = datetime.datetime(2024, 3, 10, 12)


def test_stream_counts_a_row_exactly_48_hours_late(spark, scratch):
    source = os.path.join(scratch, "in")
    late = NOON - datetime.timedelta(hours=48)
    arrivals = [[record("new", NOON)], [record("new", NOON)], [record("late", late)],
                [record("far", NOON + datetime.timedelta(days=9))], [record("far", NOON + datetime.timedelta(days=9))]]
    for number, lines in enumerate(arrivals):
        rows = spark.createDataFrame([(number * 10 + i, "f", None, line) for i, line in enumerate(lines)], LOG)
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LOG).parquet(source)
        windows.start_hourly_requests(stream, os.path.join(scratch, "out"), os.path.join(scratch, "state")).awaitTermination()
    found = {r.hour_start: r.requests for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert found == {late: 1, NOON: 2}


def test_oversized_response_is_quarantined(spark):
    log = log_of(spark, [record("a", NOON, "9223372036854775807"), record("b", NOON, "9223372036854775808"), record("c", NOON, "-")])
    assert sorted((r.host, r.bytes) for r in parse_access_log(log).collect()) == [("a", 2**63 - 1), ("c", None)]
    assert [(r.line_id, r.reason) for r in malformed_log_lines(log).collect()] == [(1, "response size out of range")]


def test_lines_without_host(spark):
    assert [r.host for r in request_hosts(log_of(spark, ["  ", None, "  \n"])).collect()] == [""]
    for line in (None, "  "):
        with pytest.raises(Exception, match="without a host"):
            log_hosts(log_of(spark, ["a b", line]), on_malformed="fail").collect()


def test_log_without_any_record_reads_back_empty(spark, scratch):
    table = os.path.join(scratch, "typed")
    store_parsed_log(log_of(spark, ["no record"]), table, os.path.join(scratch, "bad"))
    assert read_parsed_log(spark, table).collect() == []


def test_report_line_may_hold_a_carriage_return(spark, scratch):
    target = os.path.join(scratch, "report")
    write_report(spark.createDataFrame([("a\rb", "c")], "x string, y string"), target)
    assert [r.line for r in read_report_lines(spark, target).collect()] == ["a\rb\tc"]


def test_pagerank_fails_rather_than_return_unsettled_ranks(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 3)],
                                  "from_url string, to_url string, transitions bigint")
    with pytest.raises(RuntimeError, match="did not settle"):
        pagerank(links, max_iterations=2)
    assert pagerank(links).agg(F.sum("rank")).first()[0] == pytest.approx(1)


def test_applying_a_batch_writes_that_batch_only(spark, scratch):
    table = MergedTable(spark, os.path.join(scratch, "totals"), "k string, n bigint")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    assert table.apply("first", rows)
    assert table.apply("second", rows.where("k = 'b'"))
    newest = sorted(os.listdir(os.path.join(scratch, "totals", "data")))[-1]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "totals", "data", newest)).collect()] == [("b", 2)]
    assert sorted(map(tuple, table.current().collect())) == [("a", 1), ("b", 4)]


def test_compaction_keeps_the_totals(spark, scratch, monkeypatch):
    monkeypatch.setattr("loglens.sources.versioned.COMPACT_AFTER", 2)
    table = MergedTable(spark, os.path.join(scratch, "totals"), "k string, n bigint")
    for number in range(5):
        assert table.apply(str(number), spark.createDataFrame([("a", 1)], "k string, n bigint"))
    assert not table.apply("0", spark.createDataFrame([("a", 1)], "k string, n bigint"))
    assert [tuple(r) for r in table.current().collect()] == [("a", 5)]
    assert len(table._live_folders()) <= 3 < COMPACT_AFTER


def test_words_worked_out_by_hand(spark):
    text = spark.createDataFrame([(1, "s", "a b a"), (2, "s", "b"), (3, "t", "a --"), (4, "t", None), (5, "t", "")],
                                 "line_id bigint, source string, text string")
    got = {r.word: (r.sources, r.lines, r.occurrences) for r in word_document_frequency(text).collect()}
    assert got == {"a": (2, 2, 3), "b": (1, 2, 2), "": (1, 1, 1)}
    assert sorted(map(tuple, bigram_counts(text).collect())) == [("a", "b", 1), ("b", "a", 1)]


def test_attach_country_keeps_one_row_per_request(spark):
    requests = spark.createDataFrame([(1, "h"), (2, "h"), (3, "x")], "line_id bigint, host string")
    lookup = spark.createDataFrame([("h", "A"), ("h", "B"), ("h", None)], "host string, country string")
    assert sorted((r.line_id, r.country) for r in attach_country(requests, lookup).collect()) == [(1, "B"), (2, "B")]
