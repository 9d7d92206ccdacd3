"""Whitening and exact search of embeddings."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import topk_search, whitening

VECTORS = "vec_id bigint, embedding array<float>, component string, score int, vector string, total int"


def embeddings(spark, rows):
    """Rows with columns whose names clash with ones the jobs use."""
    return spark.createDataFrame([(i, v, "x", 0, "y", 1) for i, v in rows], VECTORS)


def random_vectors(seed, count, size=6):
    rng = random.Random(seed)
    return [(i, [rng.gauss(0, 0.3 + 0.1 * k) + (0.5 if k and i % 3 else 0) for k in range(size)]) for i in range(count)]


UNUSABLE = [(900, None), (901, [0.5, None, 0.1, 0.1, 0.1, 0.1]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]


def test_whitening_equals_exact_covariances(spark):
    rows = random_vectors(1, 80)
    vectors = embeddings(spark, rows + rows[:7] + [(None, rows[3][1])] + UNUSABLE + [(905, [0.1, 0.2])])
    got = whitening.whitened_vectors(vectors, 4).collect()
    assert len(got) == 4 * 88

    whole = {i: [math.floor(float(np.float32(e)) * 64) + 1_000_000 for e in v] for i, v in rows}
    distinct = sorted(set(map(tuple, whole.values())))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    covariance = np.array([[float(Fraction(sum((n * x[i] - sums[i]) * (n * x[j] - sums[j]) for x in distinct), n ** 3))
                            for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:4]
    signs = {}
    for row in (r for r in got if r.vec_id is not None):
        k, x = order[row.component - 1], whole[row.vec_id]
        assert row.n == n and row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert row.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-9) and row.identity_error < 1e-9
        want = sum(float(Fraction(n * a - s, n)) * axes[d, k] for d, (a, s) in enumerate(zip(x, sums))) / math.sqrt(values[k])
        sign = signs.setdefault(row.component, 1 if want * row.whitened >= 0 else -1)
        assert row.whitened == pytest.approx(sign * want, abs=1e-9)


def test_sums_of_squares_beyond_64_bits():
    values = np.array([[3 << 40, 1], [5 << 40, -2]], np.int64)
    assert whitening.summed_squares(values) == [(9 << 80) + (25 << 80), 5]
    values = np.full((10, 1), 1 << 30, np.int64)
    assert whitening.summed_squares(values) == [10 << 60]


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whitened_vectors(embeddings(spark, [(1, [0.25, 0.5]), (1, [0.25, 0.5]), (2, [0.25, 0.5])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, 0.0, 0.0)] * 6
    assert whitening.whitened_vectors(embeddings(spark, UNUSABLE)).collect() == []
    assert whitening.whitened_vectors(embeddings(spark, [])).collect() == []


def brute_force(rows, queries, count):
    whole = {i: [math.floor(float(np.float32(e)) * 1024) for e in v] for i, v in rows}
    found = []
    for q in sorted(filter(queries, whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:count], 1)]
    return found


@pytest.mark.parametrize("first_rows, sparse", [(512, False), (16, False), (16, True), (4, True)])
def test_search_equals_comparing_all_rows(spark, first_rows, sparse):
    rng = random.Random(first_rows)
    rows = random_vectors(2, 300, 12)
    if sparse:
        rows = [(i, [x if rng.random() < 0.3 else 0.0 for x in v][:rng.randrange(1, 13)]) for i, v in rows]
    rows += [(1000 + i, rows[i][1]) for i in range(40)]  # equal vectors, so equal scores
    vectors = embeddings(spark, rows + rows[:9] + [(None, rows[0][1])] + UNUSABLE[:4])
    got = topk_search.nearest(vectors, F.col("vec_id") % 10 == 0, 7, first_rows=first_rows).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(rows, lambda i: i % 10 == 0, 7)


def test_search_with_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.5]), (2, [0.0, 0.0])]
    got = topk_search.nearest(embeddings(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 0), (0, 2, 1, -1048576)]
    assert topk_search.nearest(embeddings(spark, rows[:1]), F.col("vec_id") == 0).collect() == []
    assert topk_search.nearest(embeddings(spark, []), F.col("vec_id") == 0).collect() == []
