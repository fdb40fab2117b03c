"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each vertex's larger (or smaller) neighbours to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.filter("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = around.join(least, "a")
    if large:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex that has an edge.

    ``edges`` has two bigint columns ``a`` and ``b``. Returns ``vertex`` and
    ``component``, one row per vertex; vertices without an edge to another one
    are absent. Large-star and small-star steps alternate until the edges form
    stars; both are joins on vertices, so no component meets in one task.
    """
    edges = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
        state = mark
        edges = saved(_star(_star(edges, large=True), large=False), "edges")
