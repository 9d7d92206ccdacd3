"""Periodic runs of words."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import repetition


def all_runs(words):
    """Every run, by following equal words at each lag and trying all smaller periods."""
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            run = words[at:end + lag]
            if len(run) >= max(6, 4 * lag) and not any(run[d:] == run[:-d] for d in range(1, lag)):
                found.append((at, len(run), lag))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


passages = st.lists(st.sampled_from("abc"), min_size=1, max_size=5)
texts = st.lists(st.tuples(passages, st.integers(1, 9)), max_size=6).map(
    lambda parts: [word for passage, times in parts for word in passage * times])


@given(texts)
@settings(max_examples=400, deadline=None)
def test_runs_equal_trying_every_period(words):
    runs, collapsed = repetition.text_runs("\t ".join(words))
    assert runs == all_runs(words)
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    assert collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_rare_words_split_segments_again_and_again():
    words = "a b a b x a b a b y c c c c c c c x a".split()
    numbers = np.unique(words, return_inverse=True)[1]
    assert repetition.repetitive_segments(numbers) == [(10, 17)]


def test_very_long_text():
    words = ["x"] * 40_000 + [str(k) for k in range(40_000)] + ["p", "q", "r"] * 30_000
    assert repetition.text_runs(" ".join(words))[0] == [(0, 40_000, 1), (80_000, 90_000, 3)]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a b c", "k"), (1, "é é x", "k"), (2, None, "k"), (None, "  ", "k")],
                                 "doc_id bigint, text string, runs string")
    rows = sorted(repetition.run_digests(repetition.periodic_runs(docs)).collect(), key=lambda r: -r.n_runs)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (1, 1, 0, 10, 2, 5000, digest("0,10,2\n"), digest("a b c"))
    assert {tuple(r) for r in rows[1:]} == {(i, 0, None, None, None, None, digest(""), digest(text))
                                            for i, text in [(1, "é é x"), (2, ""), (None, "")]}
    assert repetition.periodic_runs(docs.limit(0)).collect() == []
