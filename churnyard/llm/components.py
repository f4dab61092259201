"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder


# Over how many keys the edges of one vertex are dealt.
PARTS = 64


def _with_least(edges: DataFrame) -> DataFrame:
    """The edges (a, b) with ``m``, the smallest b of their a.

    The centre of a large group has as many edges as the group has members. They are dealt over
    ``PARTS`` keys, and the minimum is repeated for each key, so no task gets them all.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    return dealt.join(parts.withColumn("m", F.min("m").over(Window.partitionBy("a"))), ["a", "part"])


def connected_components(edges: DataFrame, folder: RunFolder) -> DataFrame:
    """Give every vertex of ``edges`` (a long, b long) the smallest vertex it is connected with.

    Alternates the "large star" and "small star" steps: each moves edges towards the smallest
    neighbour, until every vertex points straight at its component's smallest vertex. All state
    stays in tables; the driver only sees two numbers a round.

    Returns (id, component), one row per vertex. Self-edges and repeated edges are harmless; a
    row with a null end is ignored; without edges the result is empty.
    """
    edges = folder.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        ends = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
        edges = folder.keep(_with_least(large).select(ends.alias("edge")).select("edge.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
