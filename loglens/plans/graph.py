"""PageRank of the URL transition graph.

Nodes are every URL that appears in a transition; an edge u -> v weighs the
number of transitions from u to v (self-transitions left out). Ranks solve

    r(v) = (1 - d) / N + d * (sum over u of r(u) w(u, v) / W(u) + D / N)

where W(u) is u's outgoing weight and D the rank held by nodes without
outgoing edges. Power iteration runs as DataFrame joins and aggregations; the
rank table is checkpointed every few iterations to keep the plan short and
to survive executor loss. One scalar pair (dangling mass, largest relative
change) returns to the driver per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def pagerank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 400, checkpoint_every: int = 10) -> DataFrame:
    """(url, rank) for every node of the transition graph; ranks sum to 1. Fails if
    the ranks have not settled after ``max_iterations``."""
    spark = transitions.sparkSession
    checkpoint_root(spark)
    nodes = (transitions.select(F.col("from_url").alias("url"))
             .union(transitions.select(F.col("to_url").alias("url"))).distinct())
    edges = (transitions.where(F.col("from_url") != F.col("to_url"))
             .groupBy("from_url", "to_url").agg(F.sum("transitions").alias("weight")))
    out_weight = edges.groupBy("from_url").agg(F.sum("weight").alias("out_weight"))
    links = (edges.join(out_weight, "from_url")
             .select(F.col("from_url").alias("url"), "to_url", (F.col("weight") / F.col("out_weight")).alias("p"),
                     F.lit(False).alias("own"))
             .union(nodes.select("url", F.col("url").alias("to_url"), F.lit(0.0), F.lit(True)))
             .checkpoint(eager=True))
    has_out = out_weight.select(F.col("from_url").alias("url"), F.lit(True).alias("_out"))
    ranks = (nodes.join(has_out, "url", "left")
             .select("url", F.col("_out").isNull().alias("dangling"))
             .checkpoint(eager=True))
    n = ranks.count()
    if n == 0:
        return spark.createDataFrame([], "url string, rank double")
    current = ranks.withColumn("rank", F.lit(1.0 / n))
    ranks = current
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for i in range(max_iterations):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        # Each node sends rank * p along its links; its own row carries its old
        # rank along. An inner join can be split where a hub has very many links.
        own = F.col("own")
        new = (ranks.join(links, "url")
               .select(F.col("to_url").alias("node"), (F.col("rank") * F.col("p")).alias("inflow"),
                       F.when(own, F.col("rank")).alias("old"), F.when(own, F.col("dangling")).alias("dangling"))
               .groupBy("node").agg(F.sum("inflow").alias("inflow"), F.max("old").alias("_old"),
                                    F.max("dangling").alias("dangling"))
               .select(F.col("node").alias("url"), "dangling", "_old",
                       (F.lit(base) + damping * F.col("inflow")).alias("rank")))
        new = new.checkpoint(eager=True) if (i + 1) % checkpoint_every == 0 else new.persist()
        stats = new.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("d"),
                        F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta")).first()
        current.unpersist()
        current = new
        ranks = new.select("url", "dangling", "rank")
        dangling_mass = stats["d"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tolerance:
            return ranks.select("url", "rank")
    raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
