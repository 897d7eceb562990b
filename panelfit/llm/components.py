"""Connected components of a graph held as a table of links.

Every round replaces a node's links by links to its smallest neighbour, first
from its larger neighbours and then from its smaller ones, which keeps what is
connected connected and turns each component into a star around its smallest
node after a few rounds.  Minima are combined before they are shuffled, so a node
with very many links does not load one task, and links never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.session import cut_lineage


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """For links (node, other): (other, smallest of node and its others), and the same for the node."""
    smallest = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("smallest"))
    return links.join(smallest, "node")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root): every linked node and the smallest node of its component.

    ``links`` has two columns of whole numbers; null ends and links of a node
    to itself are ignored, and direction and repeats do not matter."""
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = cut_lineage(edges)
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hang_on_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        small = _hang_on_smallest(large)
        small = small.select(F.col("other").alias("node"), F.col("smallest").alias("other")).unionByName(small.select("node", F.col("smallest").alias("other")))
        edges = cut_lineage(small.where("node != other").distinct())
    return edges.select("node", F.col("other").alias("root"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    ends = edges.groupBy("node").agg(F.count(F.lit(1)).alias("up")).unionByName(edges.select(F.col("other").alias("node"), F.lit(0).cast("long").alias("up")).distinct())
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("roles")).where("up > 1 or roles > 1").isEmpty()
