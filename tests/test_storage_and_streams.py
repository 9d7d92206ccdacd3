"""Exports, batch-by-batch stored tables and streaming jobs on small made-up rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import exports, incremental, traffic
from loglens.sources.sinks import read_grouped_report, write_grouped_report
from loglens.sources.versioned import MergedTable
from loglens.streaming import counts, ingest, windows

UTC = datetime.timezone.utc
START_OF_LOG = datetime.datetime(2024, 3, 1, tzinfo=UTC)
LOG_SCHEMA = "line_id bigint, log_file string, ingested_at timestamp, line string"


def test_grouped_report_round_trips_any_label(spark, scratch):
    labels = ["", "Korea, Republic of", "a/b=c", "Ñandú ", "Unknown Location", "%41"]
    df = spark.createDataFrame([(lab, f"/u{i}\tx", i) for i, lab in enumerate(labels)],
                               "country string, url string, requests bigint")
    target = os.path.join(scratch, "by-country")
    write_grouped_report(df, "country", ["url", "requests"], [F.col("requests").desc()], target)
    back = sorted((r.country, r.line) for r in read_grouped_report(spark, target, "country").collect())
    assert back == sorted((lab, f"/u{i}\tx\t{i}") for i, lab in enumerate(labels))
    with pytest.raises(Exception):
        write_grouped_report(df, "country", ["url", "requests"], [F.col("requests").desc()], target)


def test_export_urls_by_country_keeps_order(spark, scratch, small_dir):
    from loglens.sources import tables
    log, lookup = tables.access_log(spark, small_dir), tables.host_country(spark, small_dir)
    target = os.path.join(scratch, "urls")
    exports.export_urls_by_country(log, lookup, target)
    back = exports.read_urls_by_country(spark, target)
    from loglens.plans.reports import urls_per_country
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, urls_per_country(log, lookup).collect()))
    for folder in os.listdir(target):
        if not folder.startswith("label="):
            continue
        lines = []
        for name in sorted(os.listdir(os.path.join(target, folder))):
            if name.startswith("part-"):
                lines += open(os.path.join(target, folder, name), encoding="utf-8").read().splitlines()
        keys = [(-int(x.rsplit("\t", 1)[1]), x.rsplit("\t", 1)[0].encode()) for x in lines]
        assert keys == sorted(keys)


def test_versioned_table_skips_applied_batches(spark, scratch):
    table = MergedTable(spark, os.path.join(scratch, "totals"), "k string, n bigint")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    assert table.apply("one", batch)
    assert not table.apply("one", batch)
    reopened = MergedTable(spark, os.path.join(scratch, "totals"), "k string, n bigint")
    assert not reopened.apply("one", batch)
    assert reopened.apply("two", batch)
    assert sorted(map(tuple, reopened.current().collect())) == [("a", 2), ("b", 4)]


def test_merges_are_rerunnable(spark, scratch, small_dir):
    from loglens.sources import tables
    log = tables.access_log(spark, small_dir)
    store = os.path.join(scratch, "hosts")
    first = sorted(map(tuple, incremental.merge_daily_host_counts(log, store).collect()))
    again = sorted(map(tuple, incremental.merge_daily_host_counts(log, store).collect()))
    assert first == again
    from loglens.plans.reports import requests_per_host
    assert first == sorted(map(tuple, requests_per_host(log).collect()))


def test_refresh_touches_only_its_day(spark, scratch, small_dir):
    from loglens.sources import tables
    log, lookup = tables.access_log(spark, small_dir), tables.host_country(spark, small_dir)
    target = os.path.join(scratch, "days")
    incremental.refresh_country_days(log, lookup, target)
    before = sorted(map(tuple, incremental.read_country_days(spark, target).collect()))
    day = before[0][1]
    empty_log = log.where(F.lit(False))
    incremental.refresh_country_days(empty_log, lookup, target, days=[day])
    after = sorted(map(tuple, incremental.read_country_days(spark, target).collect()))
    assert after == sorted(r for r in before if r[1] != day)
    incremental.refresh_country_days(log, lookup, target, days=[day])
    assert sorted(map(tuple, incremental.read_country_days(spark, target).collect())) == before
    want = sorted(map(tuple, traffic.requests_per_country_day(log, lookup)
                      .select("country", "day", "requests").collect()))
    assert before == want


def made_up_log(spark, n=60, start_id=1):
    """Made-up log rows a few minutes apart, every fifth delivered twice."""
    base = datetime.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(start_id, start_id + n):
        t = base + datetime.timedelta(minutes=7 * i)
        stamp = t.strftime("%d/%b/%Y:%H:%M:%S +0000")
        line = f'h{i % 3}.example - - [{stamp}] "GET /p{i % 4} HTTP/1.1" 200 {i}'
        rows.append((i, "web01/access.log", t, line))
        if i % 5 == 0:
            rows.append((i, "web01/access.log", t, line))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def stage(df, folder, pieces):
    ids = sorted({r.line_id for r in df.select("line_id").collect()})
    step = -(-len(ids) // pieces)
    for k in range(pieces):
        chunk = ids[k * step:(k + 1) * step]
        if chunk:
            df.where(F.col("line_id").between(chunk[0], chunk[-1])).coalesce(1).write.mode("append").parquet(folder)


def test_log_ingest_survives_restart(spark, scratch):
    log = made_up_log(spark)
    arrivals, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    stage(log.where(F.col("line_id") <= 30), arrivals, 3)

    def run():
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        ingest.start_log_ingest(stream, table, ckpt).awaitTermination()
    run()
    stage(log.where(F.col("line_id") > 30), arrivals, 3)
    log.where(F.col("line_id") == 10).write.mode("append").parquet(arrivals)
    run()
    run()
    stored = ingest.LogAppender(table).table(spark)
    assert stored.count() == 60 and stored.select("line_id").distinct().count() == 60


def test_streaming_counts_and_windows(spark, scratch):
    log = made_up_log(spark)
    arrivals = os.path.join(scratch, "in")
    stage(log, arrivals, 4)
    lookup = spark.createDataFrame([("h0.example", "X"), ("h1.example", "Y")], "host string, country string")

    def stream():
        return spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
    counts.start_country_counts(stream(), lookup, os.path.join(scratch, "seen"), os.path.join(scratch, "tot"),
                                os.path.join(scratch, "c1")).awaitTermination()
    totals = dict(map(tuple, counts.read_totals(spark, os.path.join(scratch, "tot"),
                                                "country string, requests bigint").collect()))
    assert totals == {"X": 20, "Y": 20}

    marker = spark.createDataFrame(
        [(999, "end", datetime.datetime(2100, 1, 1, tzinfo=UTC),
          'end.invalid - - [01/Jan/2100:00:00:00 +0000] "GET / HTTP/1.1" 200 0')], LOG_SCHEMA)
    marker.write.mode("append").parquet(arrivals)
    windows.start_hourly_requests(stream(), os.path.join(scratch, "hours"),
                                  os.path.join(scratch, "c2")).awaitTermination()
    hours = spark.read.parquet(os.path.join(scratch, "hours"))
    want = traffic.hourly_requests(log).select("hour_start", "requests")
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, want.collect()))


def test_clustered_report_keeps_each_group_in_one_file(spark, scratch, small_dir):
    from loglens.plans import stages
    from loglens.sources import tables
    log, lookup = tables.access_log(spark, small_dir), tables.host_country(spark, small_dir)
    target = os.path.join(scratch, "clustered")
    back = stages.country_urls_clustered(log, lookup, target, 4).collect()
    want = stages.country_url_pairs(log, lookup).collect()
    assert sorted((r.country, r.url, r.requests) for r in back) == sorted(map(tuple, want))
    files_per_country = {}
    for r in back:
        files_per_country.setdefault(r.country, set()).add(r.file)
    assert all(len(f) == 1 for f in files_per_country.values())
    assert {r.file for r in back} <= {0, 1, 2, 3}
    for name in sorted(os.listdir(target)):
        if name.startswith("part-"):
            lines = open(os.path.join(target, name), encoding="utf-8").read().splitlines()
            keys = [(x.split("\t", 1)[0].encode(), -int(x.rsplit("\t", 1)[1])) for x in lines]
            assert keys == sorted(keys)


def test_read_sources_tags_every_row(spark, scratch):
    from loglens.sources.files import read_key_value, read_lines, read_sources
    lookup_path, log_path = os.path.join(scratch, "lookup.csv"), os.path.join(scratch, "log.txt")
    with open(lookup_path, "w") as f:
        f.write("a.example,X\nb.example,Y\n")
    with open(log_path, "w") as f:
        f.write('a.example - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1\n')

    def hosts(spark, path):
        return read_lines(spark, path).select(F.substring_index("line", " ", 1).alias("host"), "line")
    table = read_sources(spark, {"country": (lookup_path, read_key_value, "key", "value"),
                                 "request": (log_path, hosts, "host", "line")})
    got = sorted(map(tuple, table.collect()))
    assert got == sorted([("a.example", "country", "X"), ("b.example", "country", "Y"),
                          ("a.example", "request",
                           'a.example - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1')])


def test_url_counts_and_rejects_come_from_one_table(spark, scratch, sf_dir):
    from loglens.plans import reports, stages, stores
    from loglens.sources import tables
    log, path = tables.access_log(spark, sf_dir), os.path.join(scratch, "url-counts")
    stores.store_url_counts(log, path)
    counts, rejects = stores.read_url_counts(spark, path), stores.read_url_rejects(spark, path)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, reports.host_url_counts(log).collect()))
    want = stages.url_report_quarantine(log).select("line_id", "log_file", "line")
    assert sorted(map(str, rejects.collect())) == sorted(map(str, want.collect()))
