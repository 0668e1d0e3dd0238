"""Connected components by alternating star contraction.

Edges are rewritten until every component is a star around its least node:

* the *large star* step points each node's greater neighbours at the least
  node around it;
* the *small star* step points each node and its lesser neighbours at the
  least of them.

Both steps keep the components and never add edges. The rounds grow with the
logarithm of the longest chain and run until nothing changes, so there is no
limit on a chain's length. Each round aggregates the minimum per node (reduced
on the map side, so a node with very many neighbours is no hot task) and joins
it back; as the minima are a table of their own by then, adaptive execution can
split the join where a node has very many neighbours. Edges are cut from their
lineage with reliable checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def _least_around(edges: DataFrame) -> DataFrame:
    """(u, v, m): every edge with the least node of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _least_around(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges run from the greater node u to the lesser v, so m <= v < u."""
    stars = _least_around(edges)
    return stars.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum, equal for equal edge sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_labels(edges: DataFrame, left: str, right: str, label: str = "component") -> DataFrame:
    """(node, label) for every node of ``edges``; the label is the component's least node.

    Edges with a NULL end are ignored. An edge from a node to itself makes the
    node known without linking it to another.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    stars = pairs.where("u != v")
    before = _state(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("_least"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("_least", "node").alias(label))


def connected_components(memberships: DataFrame, node: str, group: str, label: str = "component") -> DataFrame:
    """(node, label) for every node in ``memberships`` (pairs of non-NULL node, group).

    Nodes are linked when they share a group (for example artist IDs that
    share a name). A group is stated as a star around its least member rather
    than as all its pairs. The label of a component is its least node value.
    """
    least = memberships.groupBy(group).agg(F.min(node).alias("_least"))
    edges = memberships.select(node, group).distinct().join(least, group)
    return component_labels(edges, node, "_least", label).withColumnRenamed("node", node)
