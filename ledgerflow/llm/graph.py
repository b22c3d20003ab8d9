"""Connected components of an edge table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_run_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _flattened(parents: DataFrame) -> DataFrame:
    """Follow (node, root) pointers to their ends; each round halves the way."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("further"))
        parents = _written(parents.join(above, "root", "left").select(
            "node", F.coalesce("further", "root").alias("root"),
            (F.coalesce("further", "root") != F.col("root")).alias("moved")), "roots")
        done = parents.where("moved").isEmpty()
        parents = parents.drop("moved")
        if done:
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node that it
    is connected with.

    In each round every node points to its smallest neighbour, and what points to
    one end becomes one node; only edges between such nodes go on to the next."""
    found = None
    edges = edges.where("a != b")
    while True:
        links = _written(edges.select("a", "b").union(edges.select("b", "a")).distinct().toDF("node", "other"), "edges")
        roots = _flattened(links.groupBy("node").agg(F.min("other").alias("other"))
                           .select("node", F.least("node", "other").alias("root")))
        if found is None:
            found = roots
        else:
            found = found.join(roots.toDF("root", "further"), "root", "left").select(
                "node", F.coalesce("further", "root").alias("root"))
        edges = (links.where("node < other").join(roots.toDF("node", "a"), "node").join(roots.toDF("other", "b"), "other")
                 .where("a != b").select("a", "b"))
        if edges.isEmpty():
            return _written(found, "components")
