"""Iterative graph algorithms on edge lists with the columns ``src`` and ``dst``.

Edges and per-node state stay distributed, and each iteration collects only a few aggregates. State
is written to shared storage between iterations to truncate the lineage and survive executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, identified by its lowest node (the root).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", so a chain of n nodes takes about log n iterations rather than n.
    """
    links = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links = materialize(links.filter(F.col("src") != F.col("dst")).distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    return links.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("dst", "src"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.min("dst").alias("low"), F.count("*").alias("n"))
    )
    return nodes.filter((F.col("low") < F.col("src")) & (F.col("n") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "low")
    return lookup_join(edges, min_neighbours, "dst").select(
        "src", F.coalesce("low", "dst").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("low"))
    new_src = F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst"))
    return (
        lookup_join(edges, min_neighbours, "src")
        .select(new_src, "low")
        .toDF("src", "dst")
        .distinct()
    )


def shortest_paths(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` and, independently, ``hops`` to each reachable ``node``.

    Edges must have a positive ``length``, and ``source_nodes`` a single column. Each iteration only
    relaxes the outgoing edges of nodes whose distance improved in the previous one.
    """
    state = source_nodes.toDF("src").select(
        "src",
        F.lit(0.0).alias("distance"),
        F.lit(0).alias("hops"),
        F.lit(True).alias("improved"),
    )
    while True:
        observation = Observation()
        observed_df = state.observe(
            observation, F.count_if("improved").alias("improved")
        )
        state = materialize(observed_df, "graph-state")
        if not observation.get["improved"]:
            return state.select(F.col("src").alias("node"), "distance", "hops")
        candidates = lookup_join(
            edges, state.filter("improved"), "src", "inner"
        ).select(
            F.col("dst").alias("src"),
            (F.col("distance") + F.col("length")).alias("distance"),
            (F.col("hops") + 1).alias("hops"),
        )
        state = (
            union_all([state.withColumn("known", F.col("distance")), candidates])
            .groupBy("src")
            .agg(
                F.min("distance").alias("distance"),
                F.min("hops").alias("hops"),
                (~F.min("distance").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
