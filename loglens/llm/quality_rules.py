"""Quality rules whose cut-offs follow each language and source.

A fixed cut-off ("reject above 5% symbols") is right for one kind of source and
wrong for another. Here every measure is summarised per (lang, source) by a
mergeable quantile sketch, and a document is rejected when it lies far outside
what is usual among its peers: more than ``WIDTH`` times the distance between
median and upper quartile above the median. Each group's limits are averaged with those of
its whole language, which weigh as much as ``BORROWED`` documents of the group.

Two rules do not adapt: texts under ``LEAST_WORDS`` words, and texts in which
over ``MOST_REPEATED`` percent of the words stand in repeated eight-word
windows, always go. NULL or empty texts fail the first; a NULL lang or source
counts as ''. Repeated rows are judged alike, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.statistics import text_statistics
from loglens.session import materialize

LEAST_WORDS = 20
MOST_REPEATED = 30
WIDTH = 8.0
BORROWED = 200


# Shares that grow with worse text: part, whole, and whether the rest is meant. The
# last value is the least distance from median to upper quartile assumed, so that a
# group of near-identical texts does not reject ordinary variation.
MEASURES = {
    "symbols": ("n_symbols", "word_chars", False, 0.004),
    "capitals": ("n_upper", "word_chars", False, 0.015),
    "repeated_lines": ("n_dup_lines", "n_lines", False, 0.06),
    "reused_words": ("n_distinct_words", "n_words", True, 0.05),
}


def measure_column(name: str) -> Column:
    """The value of a measure, from column ``statistics``."""
    part, whole, rest, _ = MEASURES[name]
    share = F.col(f"statistics.{part}") / F.greatest(F.col(f"statistics.{whole}"), F.lit(1))
    return 1 - share if rest else share


def measured(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (a struct of the columns in ``carry``, all
    by default, so that no name can clash), lang, source and ``statistics``."""
    return docs.select(
        F.struct(*(carry or docs.columns)).alias("doc"),
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        text_statistics(F.col("text")).alias("statistics"))


def group_limits(rows: DataFrame) -> DataFrame:
    """The largest accepted value of each measure per (lang, source)."""
    usable = rows.where(F.col("statistics.n_words") >= LEAST_WORDS)
    by_group = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(measure_column(name)).alias(name) for name in MEASURES])
    by_group = materialize(by_group, "quality-sketches")
    by_lang = by_group.groupBy("lang").agg(
        *[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in MEASURES])
    own = F.col("n") / (F.col("n") + BORROWED)
    limits = []
    for name, (*_, least) in MEASURES.items():
        def limit(sketch: str, least=least) -> Column:
            median, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.5, 0.75))
            return median + WIDTH * F.greatest(upper - median, F.lit(least))

        limits.append((own * limit(name) + (1 - own) * limit(f"lang_{name}")).alias(f"most_{name}"))
    return by_group.join(by_lang, "lang").select("lang", "source", *limits)


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` with ``base_failed`` (a fixed rule rejects the text) and ``kept``.

    The limits are stored first: their real size then decides whether the join
    broadcasts them, and a source that holds much of the data can be split.
    """
    s = F.col("statistics")
    failed = (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.coalesce(measure_column(name) <= F.col(f"most_{name}"), F.lit(True))
    return (rows.join(materialize(limits, "quality-limits"), ["lang", "source"], "left")
            .select("doc", "statistics", failed.alias("base_failed"), (~failed & within).alias("kept")))


def document_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, by doc_id."""
    rows = materialize(measured(docs, ["doc_id"]), "text-statistics")
    return judged(rows, group_limits(rows)).select(
        "doc.doc_id", *[f"statistics.{name}" for name in
                        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. The texts are measured
    twice, which costs less than storing or shuffling them."""
    rows = measured(docs)
    return judged(rows, group_limits(measured(docs, ["doc_id"]))).where("kept").select("doc.*")
