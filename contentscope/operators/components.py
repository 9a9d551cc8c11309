"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.session import new_work_path


def _written(edges: DataFrame) -> DataFrame:
    """Cuts the lineage with a table in shared storage, which outlives any executor."""
    path = new_work_path(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller ones. The links thereby
    turn into stars, in a number of steps that grows with the logarithm of the
    longest path. Links of a node to itself and repeated links do no harm.
    """
    edges = _written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.unionByName(both.join(centre, "a").where("b < a").select("a", F.col("low").alias("b"))).distinct()

        centre = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = _written(edges.unionByName(centre.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
