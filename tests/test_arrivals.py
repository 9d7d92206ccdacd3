"""Stored tables that get further deliveries, and reports over visits, on made-up logs."""

import datetime
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens.plans import activity, incremental, periodic, related, restated
from tests.test_storage_and_streams import LOG_SCHEMA, UTC, made_up_log

START = datetime.datetime(2024, 3, 1, tzinfo=UTC)


def minutes(n):
    return START + datetime.timedelta(minutes=n)


def log_of(spark, requests):
    """A log of (host, minute, url) requests, in this order, each received a minute after it was made."""
    lines = [(k, "f", minutes(m + 1), f'{host} - - [{minutes(m):%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 1')
             for k, (host, m, url) in enumerate(requests)]
    return spark.createDataFrame(lines, LOG_SCHEMA)


def visits_of(requests):
    """[(host, minutes, urls)] of visits, split where a host pauses for more than 30 minutes."""
    visits = []
    for host in sorted({r[0] for r in requests}):
        last = None
        for _, m, url in sorted(r for r in requests if r[0] == host):
            if last is None or m - last > 30:
                visits.append((host, [], set()))
            visits[-1][1].append(m)
            visits[-1][2].add(url)
            last = m
    return visits


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# Deliveries to a store that holds earlier ones.

def test_new_lookup_rows_count_in_a_later_delivery(spark, scratch):
    def lookup(numbers, label):
        return spark.createDataFrame([(f"h{n}", label) for n in numbers], "host string, country string")
    store = os.path.join(scratch, "hosts")
    incremental.merge_lookup_batches(lookup(range(20), "A"), store)
    merged = incremental.merge_lookup_batches(lookup(range(10, 40), "B"), store)
    want = sorted((f"h{n}", "A" if n < 10 else "B") for n in range(40))
    assert rows(merged) == want
    assert rows(incremental.merge_lookup_batches(lookup(range(20), "A"), store)) == want


def test_later_lines_of_a_merged_day_count(spark, scratch):
    log, store = made_up_log(spark, 60), os.path.join(scratch, "totals")
    for most in (25, 25, 40, 60, 60):
        totals = incremental.merge_daily_host_counts(log.where(F.col("line_id") <= most), store)
        assert sum(n for _, n in rows(totals)) == most


def test_further_text_lines_count_once(spark, scratch):
    text, store = spark.range(90).select(F.col("id").alias("line_id"), F.lit("s").alias("source"), F.lit("word").alias("text")), \
        os.path.join(scratch, "words")
    for most in (60, 90, 90):
        assert rows(incremental.merge_word_batches(text.where(F.col("line_id") < most), store)) == [("word", most)]


def test_restated_totals_equal_counting_anew(spark, scratch):
    rng = random.Random(5)
    requests = sorted(((f"h{rng.randrange(8)}", rng.randrange(600), "/") for _ in range(150)), key=lambda r: r[1])
    log = log_of(spark, requests)
    labels = [(f"h{rng.randrange(9)}", rng.choice(["A", "B", "C", None, ""]), k) for k in (100, 200, 300, 400, 700) for _ in range(5)]
    labels += [(h, c, 450) for h, c, k in labels if k == 400]  # a batch sent again, which changes nothing
    lookup = spark.createDataFrame([(h, c, minutes(k)) for h, c, k in labels], "host string, country string, received_at timestamp")

    def counted(until):
        known = defaultdict(list)
        for host, country, k in labels:
            if country is not None and k <= until:
                known[host].append(country)
        return Counter(max(known[h]) for h, m, _ in requests if m + 1 <= until and h in known)

    def expected(until):
        times = [k for k in sorted({k for _, _, k in labels}) if k <= until]
        return sorted([(minutes(k).replace(tzinfo=None), c, n) for k in times for c, n in counted(k).items()], key=repr)

    store = os.path.join(scratch, "totals")
    assert rows(restated.totals_by_batch(spark, store)) == []
    for until in (200, 200, 300, 700):
        received = log.union(log.limit(20)).where(F.col("ingested_at") <= F.lit(minutes(until)))
        restated.merge_arrivals(received, lookup.where(F.col("received_at") <= F.lit(minutes(until))), store)
        assert rows(restated.totals_by_batch(spark, store)) == expected(until)
    assert dict(rows(restated.totals_now(log, store))) == counted(10_000)
    at_once = restated.country_totals_restated(log, lookup, os.path.join(scratch, "again"))
    assert rows(at_once.where("received_at IS NOT NULL")) == expected(700)
    assert dict(rows(at_once.where("received_at IS NULL").drop("received_at"))) == counted(10_000)


def test_daily_sketches_take_late_and_repeated_lines(spark, scratch):
    hosts = [(f"h{n}", 1440 * day + n % 1000, "/") for day in range(4) for n in range(3000 * day, 3000 * day + 6000)]
    log, store = log_of(spark, hosts), os.path.join(scratch, "days")
    late = F.col("line_id") % 7 == 0
    for part in (log.where(~late), log.where(late), log.where(late)):
        activity.summarize_days(part, store)
    found = rows(activity.distinct_hosts_any_range(spark, store))
    assert len(found) == 10
    for first, last, estimate in found:
        exact = 3000 * ((last - first).days + 2)
        assert abs(estimate - exact) <= 0.03 * exact
    assert rows(activity.distinct_hosts_any_range(spark, os.path.join(scratch, "none"))) == []


# Visits.

def browsing(seed):
    """Short visits to popular pages, and two robots that request every page in one visit each."""
    rng = random.Random(seed)
    requests = [(f"h{v}", v * 7 % 900 + k, f"/p{int(rng.expovariate(0.25))}") for v in range(60) for k in range(rng.randrange(1, 6))]
    return requests + [(robot, 10 + k, f"/p{k}") for robot in ("robot1", "robot2") for k in range(40)]


@pytest.mark.parametrize("one_in", [1, 10, 20, 1000])
def test_urls_requested_together_equal_counting_all_pairs(spark, one_in):
    requests = browsing(one_in)
    visits = [urls for _, _, urls in visits_of(requests)]
    single = Counter(url for urls in visits for url in urls)
    pairs = Counter(pair for urls in visits for pair in combinations(sorted(urls), 2))
    want = {pair: (n, single[pair[0]], single[pair[1]]) for pair, n in pairs.items() if n * one_in >= len(visits)}
    got = related.urls_requested_together(log_of(spark, requests), one_in).collect()
    assert {(r.url_a, r.url_b): (r.visits, r.a_visits, r.b_visits) for r in got} == want and len(got) == len(want)
    assert all(r.lift == pytest.approx(r.visits * len(visits) / (r.a_visits * r.b_visits)) for r in got)


def test_few_visits_are_set_aside():
    assert related.longest_paired({2: 50, 3: 9, 40: 1, 90: 1}, 2) == 3
    assert related.longest_paired({2: 50, 3: 9, 40: 1, 90: 1}, 1) == 40
    assert related.longest_paired({2: 50}, 0) == 2 and related.longest_paired({}, 5) == 0


def test_concurrent_visits_equal_looking_at_every_minute(spark):
    requests = browsing(3) + [("steady", m, "/") for m in range(0, 400, 25)]
    visits = [(times[0], times[-1]) for _, times, _ in visits_of(requests)]
    want = []
    for hour in range(0, 1500, 60):
        n, before = max((sum(a <= m <= b for a, b in visits), -m) for m in range(hour, hour + 60))
        if n:
            want.append((minutes(hour).replace(tzinfo=None), n, minutes(-before).replace(tzinfo=None)))
    assert rows(activity.concurrent_visits_per_hour(log_of(spark, requests))) == sorted(want, key=repr)
    assert activity.concurrent_visits_per_hour(log_of(spark, requests[:1]).limit(0)).collect() == []


def test_planted_periods_are_found(spark):
    rng = random.Random(8)
    hourly = [("hourly", 60 * k + (k % 10 == 0), "/status") for k in range(60)]
    mixed = [("mixed", 45 * k, "/poll") for k in range(40)] + [("mixed", rng.randrange(1800), f"/p{k}") for k in range(200)]
    times = [0]
    for _ in range(300):
        times.append(times[-1] + rng.choice([1, 2, 3, 5, 8, 13, 21, 34]))
    irregular = [("irregular", m, "/") for m in times]
    few = [("few", 30 * k, "/") for k in range(20)]
    requests = sorted(hourly + mixed + irregular + few, key=lambda r: r[1])
    found = dict(rows(periodic.periodic_hosts(log_of(spark, requests + requests[:50]))))
    assert found.keys() == {"hourly", "mixed"}
    assert found["hourly"] == pytest.approx(3600, rel=0.03) and found["mixed"] == pytest.approx(2700, rel=0.03)
