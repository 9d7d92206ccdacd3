"""Approximate results against exact ones, models on held-out hosts, and
properties of the physical plans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import models
from loglens.sources import tables


def test_distinct_host_estimates_within_bounds(spark, sf_dir):
    exact = {r.country: r.hosts for r in jobs.distinct_hosts_per_country(spark, sf_dir).collect()}
    est = {r.country: r.hosts_estimate for r in jobs.approx_distinct_hosts_per_country(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for country, hosts in exact.items():
        assert abs(est[country] - hosts) <= max(2, 0.05 * hosts)


def test_byte_quantiles_within_rank_error(spark, sf_dir):
    log, lookup = tables.access_log(spark, sf_dir), tables.host_country(spark, sf_dir)
    from loglens.operators.logs import parse_access_log
    from loglens.operators.lookup import unique_lookup
    rows = (parse_access_log(log, ["host", "bytes"]).where(F.col("bytes").isNotNull())
            .join(unique_lookup(lookup), "host").select("country", "bytes").toPandas())
    for r in jobs.approx_bytes_quantiles(spark, sf_dir).collect():
        values = rows[rows.country == r.country].bytes.to_numpy()
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_heavy_hitters_and_top_words(spark, sf_dir):
    counts = jobs.url_first_last_seen(spark, sf_dir).select("url", "requests").toPandas()
    total = counts.requests.sum()
    got = {r.url: r.requests_estimate for r in jobs.heavy_hitter_urls(spark, sf_dir).collect()}
    for url, c in zip(counts.url, counts.requests):
        if c >= 0.01 * total:
            assert url in got and abs(got[url] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert url not in got
    words = jobs.word_count(spark, sf_dir).toPandas()
    top = jobs.approx_top_words(spark, sf_dir).toPandas()
    assert len(top) == 100
    c100 = words.occurrences.sort_values(ascending=False).iloc[99]
    assert set(words[words.occurrences > c100].word) <= set(top.word)


def test_pagerank_matches_linear_solve(spark, small_dir):
    transitions = jobs.url_transitions(spark, small_dir).collect()
    nodes = sorted({t.from_url for t in transitions} | {t.to_url for t in transitions})
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for t in transitions:
        if t.from_url != t.to_url:
            weights[index[t.from_url], index[t.to_url]] += t.transitions
    out = weights.sum(axis=1)
    step = np.where(out[:, None] > 0, weights / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r.url: r.rank for r in jobs.url_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[u] - exact[index[u]]) / exact[index[u]] for u in nodes) < 1e-6


def auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


@pytest.mark.parametrize("tables_folder", ["sf0.01", "odd", "sf0.1"])
def test_robot_classifier_on_held_out_hosts(spark, data_root, tables_folder):
    folder = f"{data_root}/{tables_folder}"
    scores = jobs.robot_host_classifier(spark, folder)
    held = (models.labelled_hosts(scores, tables.host_country(spark, folder))
            .where(models.holdout(F.col("host"))).select("label", "robot_score", "is_robot").toPandas())
    assert len(held) >= 20
    assert auc(held.label.to_numpy(), held.robot_score.to_numpy()) >= 0.9
    assert ((held.robot_score >= 0.5) == (held.label == 1)).mean() >= 0.9
    assert scores.count() == jobs.requests_per_host(spark, folder).count()


def test_clusters_cover_every_host_and_repeat(spark, small_dir):
    clusters = jobs.host_behavior_clusters(spark, small_dir)
    assert clusters.count() == jobs.requests_per_host(spark, small_dir).count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    again = jobs.host_behavior_clusters(spark, small_dir)
    assert sorted(map(tuple, clusters.collect())) == sorted(map(tuple, again.collect()))


PLAN_JOBS = [jobs.requests_per_country, jobs.urls_per_country, jobs.user_messages, jobs.requests_per_host,
             jobs.word_count, jobs.parse_access_log, jobs.sessionize_hosts, jobs.url_transitions,
             jobs.top_urls_per_country, jobs.bigram_counts, jobs.tfidf_top_words_per_source,
             jobs.approx_bytes_quantiles, jobs.lookup_coverage]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.requests_per_host(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_day_slices_push_filters_to_the_scan(spark, small_dir):
    import datetime
    log = tables.access_log(spark, small_dir)
    start = datetime.datetime(2024, 3, 2, tzinfo=datetime.timezone.utc)
    sliced = log.where(F.col("ingested_at") >= F.lit(start)).select("line_id")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan
