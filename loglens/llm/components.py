"""Connected components of a link table, in plain joins and groupings.

Links are contracted into stars: in each round every node hands its neighbours
to the smallest node it knows, first the larger neighbours, then the smaller
ones. The number of rounds grows with the logarithm of the longest chain, and no
node's neighbours are ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node among itself and its ``b``s,
    stored first so that a node with very many links can be split in the join."""
    return materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-lows")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(a, b) links between values of any ordered type -> (node, root), root
    being the smallest node reachable; nodes without a link do not appear, and
    a root itself appears only as ``root``."""
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component-links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(both.join(_smallest(both), "a").where("b > a")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "component-links")
        low = _smallest(links)
        links = materialize(links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.where("a <> low")).distinct(), "component-links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
