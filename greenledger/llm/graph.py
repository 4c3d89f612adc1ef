"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step: every node points its larger (or smaller) neighbours at its smallest neighbour."""
    if larger:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(low, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the links (a, b); component is the smallest id reachable.

    Alternates large-star and small-star contraction until the links stop
    changing.  Each step's links are checkpointed, so no step recomputes the
    ones before and a lost executor costs no more than its own step.  No links
    give an empty table.
    """
    sc = edges.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        from greenledger.session import checkpoint_dir

        checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
