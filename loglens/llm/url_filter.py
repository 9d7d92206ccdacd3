"""Accepting or rejecting URLs: explicit rules first, then a character model.

URLs that a rule decides are the examples. Two variable-order Markov models, one
of accepted and one of rejected URLs, predict each character from up to
``ORDER`` - 1 characters before it, each order smoothed by the next shorter one. A
URL no rule fits is judged by the difference of its log-likelihoods per
character. The cut is calibrated on hosts left out of the models, where as large
a share of accepted as of rejected URLs would be misjudged.

The models are one table of log-ratios by sequence of characters, which grows with
the variety of URLs and is joined with the sequences of the URLs to judge. A NULL url, or
one without ``://``, has an empty host and is blocked. If the rules decide no URL one
way, the others are allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.session import materialize

ORDER = 4
SMOOTHING = 2.0
ALPHABET = 256
LEFT_OUT = 5

# (verdict, host, start of the path); a rule covers subdomains.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_column(url: Column) -> Column:
    """Between the first ``://`` and the next of / ? #, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_column(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits columns host and path."""
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
            for _, host, path in longest]
    return (F.coalesce(*[F.when(fit, host + path) for fit, (_, host, path) in zip(fits, longest)]),
            F.coalesce(*[F.when(fit, verdict) for fit, (verdict, _, _) in zip(fits, longest)]))


def sequences(urls: DataFrame, *carry: str) -> DataFrame:
    """A row for each character of column address from the ``ORDER``-th on: ``gram``, the
    ``ORDER`` characters up to it. The address is cut into characters once, so that long
    ones take no longer per character."""
    characters = urls.select(*carry, F.split("address", "").alias("characters"))
    return characters.select(*carry, F.explode(F.transform(
        F.sequence(F.lit(0), F.size("characters") - ORDER),
        lambda start: F.concat(*[F.get("characters", start + k) for k in range(ORDER)]))).alias("gram"))


def log_ratios(examples: DataFrame) -> list[DataFrame]:
    """For each length up to ``ORDER``, (gram, ratio): the log-ratio of accepted to rejected
    for the last character of each sequence in the rows of address and verdict."""
    whole = materialize(sequences(examples, "verdict").groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")),
        "url-grams")
    levels: list[DataFrame] = []
    for size in range(1, ORDER + 1):
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        level = (whole.groupBy(F.substring("gram", ORDER + 1 - size, size).alias("gram"))
                 .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
                 .withColumn("shorter", F.substring("gram", 2, size)))
        if levels:
            before = levels[-1].select(F.col("gram").alias("shorter"), F.col("p_accepted").alias("a"), F.col("p_rejected").alias("r"))
            level = level.join(before, "shorter")
        else:
            level = level.withColumns({"a": F.lit(1 / ALPHABET), "r": F.lit(1 / ALPHABET)})

        def smoothed(count: str, prior: str) -> Column:
            return (F.col(count) + SMOOTHING * F.col(prior)) / (F.sum(count).over(context) + SMOOTHING)

        levels.append(materialize(level.select("gram", smoothed("accepted", "a").alias("p_accepted"),
                                               smoothed("rejected", "r").alias("p_rejected")), "url-model"))
    return [level.select("gram", (F.ln("p_accepted") - F.ln("p_rejected")).alias("ratio")) for level in levels]


def likelihood_differences(urls: DataFrame, ratios: list[DataFrame]) -> DataFrame:
    """(number, score) of the numbered ``urls``: the mean log-ratio per character. Each
    character takes the longest sequence that the models know; this is settled once for
    each different sequence."""
    known = sequences(urls).distinct()
    for size, level in enumerate(ratios, 1):
        end = F.substring("gram", ORDER + 1 - size, size)
        known = known.withColumn("end", end).join(
            level.select(F.col("gram").alias("end"), F.col("ratio").alias(f"ratio_{size}")), "end", "left").drop("end")
    longest = F.coalesce(*[F.col(f"ratio_{size}") for size in range(len(ratios), 0, -1)], F.lit(0.0))
    known = materialize(known.select("gram", longest.alias("ratio")), "url-ratios")
    return sequences(urls, "number").join(known, "gram").groupBy("number").agg(F.avg("ratio").alias("score"))


def calibrated_cut(scored: DataFrame) -> float | None:
    """Where equal shares of accepted and rejected URLs fall on the wrong side."""
    ranks = [k / 100 for k in range(101)]
    row = scored.agg(*[F.percentile_approx(F.when(F.col("verdict") == verdict, F.col("score")), ranks, 10_000).alias(verdict)
                       for verdict in ("allow", "block")]).first()
    if row["allow"] is None or row["block"] is None:
        return None
    crossing = next(k for k in range(101) if row["allow"][k] >= row["block"][100 - k])
    return (row["allow"][crossing] + row["block"][100 - crossing]) / 2


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page."""
    split = pages.select("page_id", host_column(F.col("url")).alias("host"), path_column(F.col("url")).alias("path"))
    rule, verdict = fitting_rule(rules)
    address = F.concat(F.lit("^" * (ORDER - 1)), "host", "path", F.lit("$"))
    urls = materialize(split.withColumns({
        "rule": rule, "verdict": verdict, "address": address, "number": F.monotonically_increasing_id()}), "urls")
    left_out = F.pmod(F.xxhash64("host"), F.lit(LEFT_OUT)) == 0
    ratios = log_ratios(urls.where("verdict IS NOT NULL").where(~left_out))
    scored = urls.join(materialize(likelihood_differences(urls, ratios), "url-scores"), "number")
    cut = calibrated_cut(scored.where("verdict IS NOT NULL").where(left_out))
    judged = F.when(F.col("host") == "", "block").when(F.lit(cut is None) | (F.col("score") >= F.lit(cut)), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
