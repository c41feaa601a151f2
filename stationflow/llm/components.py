"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (columns ``a``, ``b``).

    Every round first hangs each node's larger neighbours on its smallest
    neighbour, then does the same among a node and its smaller neighbours.  The
    edges end as stars around the smallest nodes, after about log(nodes) rounds.
    Minima are pre-aggregated, so a node with very many neighbours is no burden
    to one task, and each round is stored, so a lost executor costs one round.
    """

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = written(pairs.distinct(), "component-edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return pairs, tuple(state)

    # Each pair has its larger node first.
    pairs, state = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        drawn = hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs, after = stored(drawn.union(least))
        if after == state:
            break
        state = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
