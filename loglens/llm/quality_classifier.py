"""A quality score from a sparse ensemble of readable rules.

Shallow trees are grown on text statistics. Every path from a root to a node
becomes a rule (a conjunction such as "symbols > 0.02 and capitals <= 0.1"),
a logistic regression with a lasso penalty keeps the few rules that matter, and
those are compiled into one Spark column expression, so scoring needs no model
object. Training uses at most about ``MOST_TRAINING`` labelled rows, chosen by
a hash of doc_id; scoring covers every text.

NULL and empty texts have zero statistics and are scored like any other. If
the labels hold fewer than two classes, every score is the smoothed share of
label 1. A label belongs to all rows of its doc_id; NULL labels are ignored.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.statistics import text_statistics
from loglens.session import materialize

MOST_TRAINING = 40_000
TREES = 20
DEPTH = 3
LASSO = 0.002
SEED = 17

SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}
FEATURES = [*SHARES, "n_words"]

Rule = tuple[tuple[int, str, float], ...]


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, one double per name in ``FEATURES``) for every text."""
    rows = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    return rows.select("doc_id", *[(F.col(f"s.{a}") / F.greatest(F.col(f"s.{b}"), F.lit(1))).alias(name)
                                   for name, (a, b) in SHARES.items()],
                       F.col("s.n_words").cast("double").alias("n_words"))


def tree_rules(description: str) -> list[Rule]:
    """Every distinct root-to-node path in Spark's text form of a forest, in
    which deeper conditions are indented further."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in description.splitlines():
        if "Tree" in line:
            path = []
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (int(found[2]), found[3], float(found[4]))))
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """True where all conditions of the rule hold."""
    holds = F.lit(True)
    for feature, sign, limit in rule:
        value = F.col(FEATURES[feature])
        holds = holds & (value <= limit if sign == "<=" else value > limit)
    return holds


def fit_score(labelled: DataFrame) -> Column:
    """Learn from rows of ``FEATURES`` and ``label`` (0 or 1); the result is a
    column expression over ``FEATURES`` between 0 and 1."""
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return F.lit((counts.get(1, 0) + 1) / (total + 2))
    share = min(1.0, MOST_TRAINING / total)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows.select("features", "label"))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return F.lit((counts[1] + 1) / (total + 2))
    hits = sample.select("label", F.array(*[rule_column(r).cast("double") for r in rules]).alias("hits"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False).fit(
        hits.select("label", array_to_vector("hits").alias("features")))
    logit = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray()):
        if not math.isclose(weight, 0.0, abs_tol=1e-12):
            logit = logit + F.when(rule_column(rule), float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def is_held_out(doc_id: Column) -> Column:
    """One document in three, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document."""
    rows = materialize(features(docs), "quality-features")
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    labelled = rows.where(~is_held_out(F.col("doc_id"))).join(known, "doc_id")
    score = fit_score(materialize(labelled, "quality-labelled"))
    return (rows.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
