"""Strict log parsing, sessions and arrival-order maxima on small made-up rows,
checked against brute-force Python versions."""

import datetime
import random

import pytest

from loglens.operators.logs import malformed_log_lines, parse_access_log
from loglens.operators.sequence import max_before
from loglens.operators.sessions import sessions, transitions

UTC = datetime.timezone.utc
SCHEMA = "line_id bigint, log_file string, ingested_at timestamp, line string"

# Made-up log lines: good records in several shapes, and malformed ones.
GOOD = [
    'h1 - - [01/Mar/2024:01:01:56 +0100] "GET /a?x=1 HTTP/1.1" 200 1731',
    'h2 id u [29/Feb/2024:19:20:34 -0500] "POST /b HTTP/1.0" 404 -',
    'h3 - - [01/Mar/2024:05:49:10 +0530] "GET /c HTTP/2.0" 301 5 "http://r.example/x" "Agent 1.0"',
    'h4 - - [01/Mar/2024:00:00:00 +0000] "GET /d\tx HTTP/1.1" 200 7 "" "-"',
]
BAD = [
    'h - - [01/Mar/2024:01:01:56 +0100] "GET  /a HTTP/1.1" 200 1',
    'h - - [30/Feb/2024:01:01:56 +0100] "GET /a HTTP/1.1" 200 1',
    'h - - [01/mar/2024:01:01:56 +0100] "GET /a HTTP/1.1" 200 1',
    'h - - [01/Mar/2024:01:01:56 +0100] "GET /a\tHTTP/1.1" 200 1',
    'h - - [01/Mar/2024:01:01:56 +0100] "-" 408 -',
    'h - - [01/Mar/2024:01:01:56 +0100] "GET /a HTTP/1.1" 200 1 "r"',
    ' h - - [01/Mar/2024:01:01:56 +0100] "GET /a HTTP/1.1" 200 1',
    'h - - [01/Mar/2024:01:01:56 +0100] "GET /a HTTP/1.1" 2000 1',
    "--- not a log line ---", "", "   ", None,
]


@pytest.fixture()
def mixed_log(spark):
    lines = GOOD + BAD
    rows = [(i + 1, "f", None, line) for i, line in enumerate(lines)]
    rows.append((1, "f", None, GOOD[0]))
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_fields(mixed_log):
    got = {r.line_id: r for r in parse_access_log(mixed_log).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].event_time == datetime.datetime(2024, 3, 1, 0, 1, 56)
    assert (got[1].host, got[1].method, got[1].url, got[1].status, got[1].bytes) == ("h1", "GET", "/a?x=1", 200, 1731)
    assert got[1].referrer is None and got[1].user_agent is None
    assert (got[2].ident, got[2].auth_user, got[2].bytes) == ("id", "u", None)
    assert got[2].event_time == datetime.datetime(2024, 3, 1, 0, 20, 34)
    assert (got[3].referrer, got[3].user_agent) == ("http://r.example/x", "Agent 1.0")
    assert got[3].event_time == datetime.datetime(2024, 3, 1, 0, 19, 10)
    assert (got[4].url, got[4].referrer, got[4].user_agent) == ("/d\tx", "", "-")


def test_malformed_lines_complement_parsed(mixed_log):
    bad = {r.line_id: r.reason for r in malformed_log_lines(mixed_log).collect()}
    assert sorted(bad) == list(range(5, 5 + len(BAD)))
    assert all(bad.values())


def brute_sessions(rows, gap):
    """Brute-force sessionizer over (host, t, line_id, url) tuples."""
    out, last = {}, {}
    for host, t, line_id, url in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev = last.get(host)
        if prev is None or t - prev[0] > gap:
            key = (host, t)
            out[key] = {"end": t, "n": 0, "urls": set(), "steps": []}
            prev_url = None
        else:
            key = prev[1]
            prev_url = prev[2]
        s = out[key]
        s["end"], s["n"] = t, s["n"] + 1
        s["urls"].add(url)
        if prev_url is not None:
            s["steps"].append((prev_url, url))
        last[host] = (t, key, url)
    return out


def made_up_visits(seed=3):
    """Requests of a few hosts with gaps around the 30-minute limit, including
    exactly 30 minutes, ties in time and long unbroken runs."""
    rng = random.Random(seed)
    base = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    rows, line_id = [], 0
    for host in ["busy", "calm", "edge"]:
        t = base
        for _ in range(300 if host == "busy" else 60):
            step = rng.choice([0, 1, 60, 600, 1799, 1800, 1801, 3600, 7200])
            t = t + datetime.timedelta(seconds=step, microseconds=rng.choice([0, 0, 1]))
            line_id += 1
            rows.append((host, t, line_id, f"/p{rng.randint(0, 5)}"))
    return rows


@pytest.mark.parametrize("bucket", [7, 60, 900, 86400])
def test_sessions_match_brute_force(spark, bucket):
    rows = made_up_visits()
    df = spark.createDataFrame(rows, "host string, event_time timestamp, line_id bigint, url string")
    want = brute_sessions(rows, datetime.timedelta(minutes=30))
    got = {(r.host, r.session_start.replace(tzinfo=UTC)): r
           for r in sessions(df, bucket_seconds=bucket).collect()}
    assert set(got) == set(want)
    for key, s in want.items():
        r = got[key]
        assert (r.session_end.replace(tzinfo=UTC), r.requests, r.urls) == (s["end"], s["n"], len(s["urls"]))
    steps = {}
    for s in want.values():
        for pair in s["steps"]:
            steps[pair] = steps.get(pair, 0) + 1
    got_steps = {(r.from_url, r.to_url): r.transitions for r in transitions(df, bucket_seconds=bucket).collect()}
    assert got_steps == steps


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_max_before_matches_running_max(spark, block):
    rng = random.Random(5)
    values = [(i, rng.randint(0, 50)) for i in range(1, 200)]
    df = spark.createDataFrame(values, "line_id bigint, v int")
    got = {r.line_id: r.m for r in max_before(df, "v", "m", block_size=block).collect()}
    best = None
    for line_id, v in values:
        assert got[line_id] == best
        best = v if best is None else max(best, v)
