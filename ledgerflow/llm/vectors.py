"""Preparing vectors for search: usable rows, copies put together, shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_usable(vector: Column | str) -> Column:
    """Neither null nor empty, and no component null, NaN or infinite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """From (id, vector): one row per different vector, with its ``keep`` smallest
    ids in order. A search for fewer neighbours than that, which prefers smaller
    ids among equals, never needs the others, so a vector with very many copies
    costs no more than ``keep`` rows."""
    order = Window.partitionBy("vector").orderBy("id")
    few = vectors.select("id", "vector", F.row_number().over(order).alias("copy")).where(F.col("copy") <= keep)
    return few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def in_shards(df: DataFrame, shards: int, by: str) -> DataFrame:
    """Add an even ``shard`` number."""
    return df.withColumn("shard", F.pmod(F.xxhash64(by, F.lit(1)), F.lit(shards)).cast("int"))


def query_blocks(queries: DataFrame, shards: int, blocks: int) -> DataFrame:
    """Queries (id, vector) in blocks, each block once for every shard."""
    return (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))


def best_ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query over all shards, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
