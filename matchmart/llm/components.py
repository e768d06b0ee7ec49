"""Connected components of a large graph, by joins and minima."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(frame: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """The rows, read back from a new table in ``folder``, so that lost executors cost no rework.

    A higher ``level`` of compression takes less disk and more time.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them all.

    ``upward``: only neighbours above the node move; otherwise the node and those below.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.where("b > a") if upward else both
    tied = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def are_stars(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one edge, to a node ``b`` that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(2).alias("weight")).union(
        edges.select("b", F.lit(1)).distinct()
    )
    return not ends.groupBy("node").agg(F.sum("weight").alias("weight")).where("weight > 2").count()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, from edges ``a`` and ``b``.

    Nodes without an edge, and each component's least node, aren't listed.  Every pass
    halves the distance to the least node at least, so few passes do.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    while True:
        edges = saved(stars(stars(edges, upward=True), upward=False), folder)
        if are_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
