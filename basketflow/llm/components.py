"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketflow.operators.ranking import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a, b``); component is its smallest node.

    Alternates two steps until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both only
    need a minimum per node, which is combined before the shuffle, so a node
    with very many neighbours is no burden.  Each step's links are written to
    the checkpoint folder.
    """

    def step(edges: DataFrame) -> DataFrame:
        """Edges point from ``a`` to ``b``; all neighbours of a node move to its smallest neighbour."""
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    edges = freeze(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            step(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        small = step(large)
        small = small.select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                )
            ).alias("edge")
        ).select("edge.a", "edge.b").where("a != b").distinct()
        seen = Observation()
        edges = freeze(
            small.observe(
                seen,
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest"),
            ),
            "links",
        )
        after = (seen.get["rows"], seen.get["digest"])
        if after == before or not after[0]:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(
        stars.select(F.col("component").alias("node"), "component").distinct()
    )
