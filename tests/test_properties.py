"""Property checks on random made-up lines: key/value cutting and message
parsing against plain Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.operators.records import message_records
from loglens.sources.files import split_key_value

# Made-up line text: commas, spaces, tabs and a few letters, often repeated.
pieces = st.text(alphabet=st.sampled_from([",", " ", "\t", "a", "b", "7", "é"]), max_size=12)


def python_message(line):
    fields = re.sub(r",+\Z", "", line).split(",")
    return (fields[0], fields[1]) if len(fields) == 2 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=60))
def test_key_value_and_messages_match_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    kv = [tuple(r) for r in split_key_value(df.select("line")).collect()]
    assert kv == [tuple(x.split(",", 1)) if "," in x else (x, "") for x in lines]
    got = {r.line_id: (r.user_id, r.message) for r in message_records(df).collect()}
    want = {i: python_message(x) for i, x in enumerate(lines) if python_message(x) is not None}
    assert got == want


# Made-up text mixing separators, non-separating white space and punctuation.
texts = st.text(alphabet=st.sampled_from([" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "a", "B", "_", "1",
                                          "'", "-", "é", "λ"]), max_size=30)


def python_words(text):
    return [re.sub(r"[^A-Za-z0-9_]", "", t) for t in re.split(r"[ \t\n\r\f]+", text) if t != ""]


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_tokenize_matches_python(spark, lines):
    from loglens.operators.text import tokenize
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, text string")
    got = sorted((r.line_id, r.word) for r in tokenize(df, "text", ["line_id"]).collect())
    want = sorted((i, w) for i, x in enumerate(lines) for w in python_words(x))
    assert got == want


# Made-up log-like lines: hosts, quotes, spaces and request-like words.
log_lines = st.lists(st.sampled_from(["h", " ", '"', "GET", "/a", "?q=1", "\t", "HTTP/1.1", "-", ""]),
                     max_size=10).map("".join)


def python_request(line):
    parts = line.split('"', 2)
    if len(parts) < 2:
        return None
    pieces = parts[1].rstrip(" ").split(" ")
    return (line.split(" ", 1)[0], pieces[1]) if len(pieces) >= 2 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(log_lines, min_size=1, max_size=40))
def test_log_requests_match_python(spark, lines):
    from loglens.operators.logs import log_requests
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.host, r.url) for r in log_requests(df).collect()}
    want = {i: python_request(x) for i, x in enumerate(lines) if python_request(x) is not None}
    assert got == want


# Made-up host names built from digits and dots, some with a sign or letters.
hosts = st.lists(st.sampled_from(["0", "1", "25", "255", "256", "007", "1000", ".", "+1", "a", ""]),
                 max_size=9).map("".join)


def python_kind(host):
    parts = host.split(".")
    if host == "":
        return "empty"
    if len(parts) == 4 and all(p.isdigit() and p.isascii() and int(p) <= 255 for p in parts):
        return "ipv4"
    return "name"


@settings(max_examples=10, deadline=None)
@given(st.lists(hosts, min_size=1, max_size=40))
def test_host_kinds_match_python(spark, names):
    from loglens.plans.traffic import host_kind_requests
    lines = [f"{h} - - x" for h in names]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id bigint, line string")
    got = {r.kind: (r.requests, r.hosts) for r in host_kind_requests(df).collect()}
    want = {}
    for h in names:
        want.setdefault(python_kind(h), []).append(h)
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}
