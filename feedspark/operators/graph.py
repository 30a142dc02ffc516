"""Connected components of large, skewed graphs with DataFrame joins.

Every link is kept once, from its larger node to its smaller one. Two steps
alternate until the graph is a set of stars around each component's smallest
node:

* the *large star* step hangs a node below the smallest neighbour of the node
  it points to;
* the *small star* step hangs all nodes that one node points to, and the node
  itself, below the smallest of them.

Both keep components intact and never add links, and the number of rounds
grows with the logarithm of a component's size, not with the length of its
longest chain. Links are checkpointed to the session's shared checkpoint
folder after each round, so a lost executor costs one round at most. The
centre of a giant component is only ever looked up on the side that adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.session import checkpoint_root


def downward_links(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every link once as (a, b) with a > b; self-loops and NULL ends are dropped."""
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .distinct()
    )


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"), F.max("b").alias("high"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of a link; component = smallest node in it.

    Nodes without a link to another node are not returned. An empty input gives
    an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = downward_links(edges, src, dst).checkpoint()
    while True:
        below = _lowest(links).select("n", "low")
        raised = links.join(below, links.b == below.n, "left").select("a", F.coalesce("low", "b").alias("b"))
        low = _lowest(raised).select("n", "low")
        joined = raised.join(low, raised.a == low.n).select("a", "b", "low")
        links = (
            joined.select(
                F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
            )
            .select("x.*")
            .filter("a > b")
            .distinct()
            .checkpoint()
        )
        inner = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
        if inner.isEmpty() and _lowest(links).filter("low < high").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: nodes per component (an aggregate joined back by component)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
