"""Phrase search, lookup typing errors and line templates on made-up rows."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from loglens.plans import lookups, phrases, templates
from tests.test_arrivals import rows
from tests.test_storage_and_streams import LOG_SCHEMA, START_OF_LOG


def test_phrases_equal_a_plain_scan(spark, scratch):
    rng = random.Random(6)
    lines = [(k, f"s{rng.randrange(4)}" if k % 2 else "long", " ".join(rng.choice(["The", "the,", "of", "Water", "--", "it's"]) for _ in range(rng.randrange(6))))
             for k in range(300)] + [(900, "none", None), (901, "none", " -- ")]
    text = spark.createDataFrame(lines, "line_id bigint, source string, text string")
    index = os.path.join(scratch, "index")
    phrases.store_index(text.repartition(5), index)
    asked = ["water", "the THE", "of the water", "its the", "absent of", "--"]
    got = {(r.phrase, r.source): (r.occurrences, r.first_line_id, r.score) for r in phrases.search_phrases(spark, index, asked).collect()}

    words = {}
    for line_id, source, line in lines:
        for token in (line or "").split():
            word = "".join(c for c in token if c.isalnum()).lower()
            if word:
                words.setdefault(source, []).append((word, line_id))
    mean = sum(map(len, words.values())) / len(words)
    want = {}
    for phrase in asked:
        parts = ["".join(c for c in p if c.isalnum()).lower() for p in phrase.split()]
        parts = [p for p in parts if p]
        found = {s: [k for k in range(len(w)) if parts and [x for x, _ in w[k:k + len(parts)]] == parts] for s, w in words.items()}
        holding = sum(1 for places in found.values() if places)
        for source, places in found.items():
            if places:
                f, n = len(places), len(words[source])
                score = math.log(1 + (len(words) - holding + 0.5) / (holding + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n / mean)
                want[phrase, source] = (f, words[source][places[0]][1], pytest.approx(score))
    assert got == want and len(want) > 15


def test_blocks_of_lines_number_words_alike(spark):
    text = spark.createDataFrame([(k, "s", "a b " * (k % 3)) for k in range(40)], "line_id bigint, source string, text string")
    assert rows(phrases.numbered_words(text, 7)) == rows(phrases.numbered_words(text))


def one_error(a, b):
    """Edit distance one, neighbouring characters swapped included."""
    inserted = {b[:k] + b[k + 1:] for k in range(len(b))}
    left_out = {a[:k] + a[k + 1:] for k in range(len(a))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    swapped = any(a[:k] + a[k + 1] + a[k] + a[k + 2:] == b for k in range(len(a) - 1))
    return a != b and (a in inserted or b in left_out or replaced or swapped)


def test_typos_equal_comparing_all_hosts(spark):
    rng = random.Random(2)
    def hosts(n):
        return sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(0, 5))) for _ in range(n)})
    asked, known = hosts(60), hosts(40)
    log = spark.createDataFrame([(k, "f", START_OF_LOG, f"{h} - x") for k, h in enumerate(asked)], LOG_SCHEMA)
    lookup = spark.createDataFrame([(h, "X") for h in known] * 2, "host string, country string")
    want = {(a, b) for a in asked for b in known if a not in known and one_error(a, b)}
    got = lookups.lookup_typos(log, lookup).collect()
    assert {(r.host, r.lookup_host) for r in got} == want and len(got) == len(want) > 30


def test_made_up_formats_are_recovered(spark):
    lines = [f"job {k} done" for k in range(40)] + [f"disk {k % 5} is  full" for k in range(20)] + [None, "", "odd one"]
    log = spark.createDataFrame([(k, "f", START_OF_LOG, line) for k, line in enumerate(lines)] * 2, LOG_SCHEMA)
    found = {r.template: (r.lines, r.first_line_id) for r in templates.malformed_line_templates(log).collect()}
    numbered = {f"disk {k} is  full": (4, 40 + k) for k in range(5)}
    assert found == {"job <*> done": (40, 0), **numbered, None: (1, 60), "<*>": (1, 61), "<*> <*>": (1, 62)}
    open_number = {r.template for r in templates.malformed_line_templates(log, least_lines=5).collect()}
    assert "disk <*> is  full" in open_number
    assert templates.malformed_line_templates(log.where(F.lit(False))).collect() == []
