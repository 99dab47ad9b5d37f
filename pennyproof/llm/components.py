"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyproof.operators.execution import materialize_as_parquet


def find_connected_components(
    pairs: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Given edges as two id columns, return each non-root `node` with the lowest id in its component as `root`.

    Each iteration makes every node's lowest neighbour its parent, applies path halving and moves the remaining
    edges towards the roots (Liu and Tarjan, 2019), so even a long chain converges quickly. Adjacency lists are
    never collected, and both sides of each join are materialized, which lets Spark split the skewed partitions
    of high-degree nodes. The intermediate tables and the result are written to `work_dir` if it is given.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = edges.filter("node != root")
    while True:
        neighbour_bounds = edges.groupBy("node").agg(
            F.min("root").alias("parent"), F.max("root").alias("highest")
        )
        parents = materialize_as_parquet(neighbour_bounds, work_dir)
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        forest = parents.select("node", F.col("parent").alias("root"), "highest").join(
            root_parents, "root", "left"
        )
        if forest.filter("root != highest OR above IS NOT NULL").isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        joined = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .filter(src != dst)
        )
        edges = materialize_as_parquet(
            joined.select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
            ),
            work_dir,
        )
