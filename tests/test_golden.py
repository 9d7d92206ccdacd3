"""Hand-worked cases: small inputs built here, with results derived by hand."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators.logs import log_hosts, log_requests
from loglens.operators.records import message_line_rejects, message_records
from loglens.operators.text import tokenize
from loglens.plans import reports
from loglens.sources.files import read_key_value, read_lines, split_key_value
from loglens.sources.sinks import write_report


def log_line(host, url):
    return f'{host} - - [01/Jan/2024:00:00:00 +0000] "GET {url} HTTP/1.1" 200 10'


REQUESTS = [
    ("a.example", "/x"), ("a.example", "/x"), ("a.example", "/y"),
    ("b.example", "/x"), ("b.example", "/y?q=1"),
    ("c.example", "/y"), ("c.example", "/y"), ("c.example", "/x"),
    ("u.example", "/x"), ("u.example", "/z"),
    ("nobody.example", "/x"),
]
LOOKUP = [("a.example", "United States"), ("b.example", "United States"), ("c.example", "Canada"),
          ("u.example", "Unknown Location"), ("idle.example", "France")]


@pytest.fixture()
def small_log(spark):
    rows = [(i + 1, "web01/access.log", None, log_line(h, u)) for i, (h, u) in enumerate(REQUESTS)]
    return spark.createDataFrame(rows, "line_id bigint, log_file string, ingested_at timestamp, line string")


@pytest.fixture()
def small_lookup(spark):
    return spark.createDataFrame(LOOKUP, "host string, country string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_requests_per_country(small_log, small_lookup):
    assert rows(reports.requests_per_country(small_log, small_lookup)) == [
        ("United States", 5), ("Canada", 3), ("Unknown Location", 2)]


def test_urls_per_country(small_log, small_lookup):
    assert rows(reports.urls_per_country(small_log, small_lookup)) == [
        ("Canada", "/y", 2), ("Canada", "/x", 1),
        ("United States", "/x", 3), ("United States", "/y", 1), ("United States", "/y?q=1", 1)]


def test_keep_unknown_flips(small_log, small_lookup):
    r1 = rows(reports.requests_per_country(small_log, small_lookup, keep_unknown=False))
    assert r1 == [("United States", 5), ("Canada", 3)]
    r2 = rows(reports.urls_per_country(small_log, small_lookup, keep_unknown=True))
    assert ("Unknown Location", "/x", 1) in r2 and ("Unknown Location", "/z", 1) in r2


def test_conflicting_lookup_row_takes_greatest_label(spark, small_log, small_lookup):
    lookup = small_lookup.unionByName(spark.createDataFrame([("c.example", "Chile")], small_lookup.schema))
    result = dict(rows(reports.requests_per_country(small_log, lookup)))
    assert "Canada" not in result and result["Chile"] == 3


def test_repeated_delivery_counts_once(small_log, small_lookup):
    doubled = small_log.unionByName(small_log.where(F.col("line_id") <= 3))
    assert (rows(reports.requests_per_country(doubled, small_lookup))
            == rows(reports.requests_per_country(small_log, small_lookup)))


def test_label_with_comma_stays_whole(spark, small_log, small_lookup):
    lookup = small_lookup.where(F.col("host") != "c.example").unionByName(
        spark.createDataFrame([("c.example", "Korea, Republic of")], small_lookup.schema))
    assert ("Korea, Republic of", 3) in rows(reports.requests_per_country(small_log, lookup))


# Made-up log lines covering every malformed shape the URL reader knows.
LINE_CASES = [
    ('h "GET /a?x=1 HTTP/1.1"', ("h", "/a?x=1")),
    ('h "GET /a"', ("h", "/a")),
    ('h "GET /a b HTTP/1.1"', ("h", "/a")),
    ('h "GET  /a"', ("h", "")),
    ('h "GET /a', ("h", "/a")),
    (' h "GET /a"', ("", "/a")),
    ('h "GET "', None), ('h "-"', None), ("h no quote", None), ("", None), ("   ", None), (None, None),
]


def test_log_requests_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(LINE_CASES)], "line_id bigint, line string")
    got = {r.line_id: (r.host, r.url) for r in log_requests(df).collect()}
    for i, (_, want) in enumerate(LINE_CASES):
        assert got.get(i) == want


def test_log_hosts_cases(spark):
    lines = ["h x", "", " h", "   ", None, "solo"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    assert sorted(rows(log_hosts(df))) == [(0, "h"), (1, ""), (2, ""), (5, "solo")]


def test_log_hosts_can_fail_on_malformed(spark):
    df = spark.createDataFrame([(1, "   ")], "line_id bigint, line string")
    with pytest.raises(Exception):
        log_hosts(df, on_malformed="fail").collect()


def test_read_lines_endings(spark, scratch):
    path = os.path.join(scratch, "a.txt")
    with open(path, "wb") as f:
        f.write("﻿a\r\nb\rc\n\nd".encode())
    assert [r.line for r in read_lines(spark, path).collect()] == ["a", "b", "c", "", "d"]


def test_key_value_cases(spark):
    lines = ["h,Korea, Republic of", "nosep", ",x", "", "h, x ", '"a,b",c']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert rows(split_key_value(df)) == [
        ("h", "Korea, Republic of"), ("nosep", ""), ("", "x"), ("", ""), ("h", " x "), ('"a', 'b",c')]


def test_read_key_value_file(spark, scratch):
    path = os.path.join(scratch, "kv.csv")
    with open(path, "wb") as f:
        f.write(b"10.0.0.1,Intranet\r\nh,Korea, Republic of\r\n")
    assert rows(read_key_value(spark, path)) == [("10.0.0.1", "Intranet"), ("h", "Korea, Republic of")]


def test_write_report_verbatim_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("", "x "), ('a"b', "y"), ("c", None)], "k string, v string")
    target = os.path.join(scratch, "out")
    write_report(df, target, single_file=True)
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(target)) if f.startswith("part-"))
    assert text == '\tx \na"b\ty\nc\t\n'
    with pytest.raises(Exception):
        write_report(df, target)
    assert sorted(f for f in os.listdir(target) if f.startswith("part-"))


MESSAGE_CASES = [("1,hi", ("1", "hi")), ("1,hi,,", ("1", "hi")), (",hi", ("", "hi")), ("1,hi ", ("1", "hi ")),
                 ("1,a,b", None), ("1,", None), ("1,,x", None), ("1", None), ("", None), (",,", None),
                 (None, None)]


def test_message_records_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(MESSAGE_CASES)], "line_id bigint, line string")
    got = {r.line_id: (r.user_id, r.message) for r in message_records(df).collect()}
    rejected = {r.line_id: r.fields for r in message_line_rejects(df).collect()}
    for i, (line, want) in enumerate(MESSAGE_CASES):
        assert got.get(i) == want
        assert (i in rejected) == (want is None)
    assert rejected[8] == 1 and rejected[10] is None and rejected[4] == 3


def test_user_messages_order(spark):
    users = spark.createDataFrame([("1", "Ann"), ("2", "Ben"), ("3", "Cy")], "user_id string, name string")
    lines = spark.createDataFrame(list(enumerate(["1,hi", "1,hi", "13,orphan", "2,a,b", "2,ok,"])),
                                  "line_id bigint, line string")
    assert rows(reports.user_messages(users, lines)) == [
        ("1", "A", "Ann"), ("1", "B", "hi"), ("1", "B", "hi"), ("13", "B", "orphan"),
        ("2", "A", "Ben"), ("2", "B", "ok"), ("3", "A", "Cy")]


def test_word_count_case(spark):
    text = "The the, the\n  don't -- café a_b\t42!\n\nx\x0by ...\n"
    df = spark.createDataFrame([(text,)], "text string")
    assert dict(rows(reports.word_count(df))) == {
        "": 2, "42": 1, "The": 1, "a_b": 1, "caf": 1, "dont": 1, "the": 2, "xy": 1}


def test_tokenize_skips_null_and_blank(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \t "), (4, "a a")], "line_id bigint, text string")
    assert rows(tokenize(df, "text", ["line_id"])) == [(4, "a"), (4, "a")]
