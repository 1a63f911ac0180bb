"""Connected components of a graph given as edges, in DataFrame operations.

Alternates two steps until nothing changes: every node's larger neighbours are
tied to its smallest one, then its smaller neighbours are. Each component ends
as a star around its smallest node after a few rounds, however long its chains.
Smallest neighbours are found by aggregation and joined back, so a node with
very many edges is added up before the shuffle and split in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanledger.sources.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its
    smallest node.

    `edges` has columns `a` and `b` of one sortable type. Direction, repeated
    edges and loops don't matter; edges with a null end are passed over.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    star = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(star)
    while state[0]:
        # Larger neighbours go to the smallest neighbour, or to the node itself.
        both = star.union(star.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(star.where("a = b")).distinct().checkpoint()
        # Smaller neighbours and the node itself go to the smallest neighbour.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, state = state, _state(star)
        if state == before:
            break
    roots = star.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    code = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(code)).first())
