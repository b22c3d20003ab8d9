"""Approximate nearest neighbours by graph search.

Vectors are spread over shards, and each shard's neighbour graph is found by
descent: starting from random neighbours, a join gives every node the neighbours
of some of its neighbours, and the nearest of them replace worse ones. A query
walks the graph of every shard greedily, keeping a beam of the best nodes seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import best_ranked, distinct_vectors, in_shards, is_usable, query_blocks
from ledgerflow.session import new_run_path

NEAR = 24        # neighbours kept per node
HOPS = 10        # neighbours whose neighbours are looked at in a round
GRAPH = "shard int, node int, ids array<long>, vector array<{kind}>, near array<int>, links array<int>"


def _with_links(near: np.ndarray, seed: int) -> np.ndarray:
    """Neighbours, and as many random ones of the nodes that point back; -1: none."""
    n, k = near.shape
    source, target = np.repeat(np.arange(n), k), near.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((np.random.default_rng(seed).random(len(target)), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, k), -1)
    back[target[place < k], place[place < k]] = source[place < k]
    return np.hstack([near, back])


def _nearest(vectors: np.ndarray, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The ``NEAR`` nearest different nodes among ``found`` for each of ``rows``."""
    found = np.sort(found, 1)
    score = np.einsum("nkd,nd->nk", vectors[found], vectors[rows])
    bad = (found < 0) | (found == rows[:, None])
    bad[:, 1:] |= found[:, 1:] == found[:, :-1]
    score[bad] = -np.inf
    top = np.argpartition(-score, min(NEAR, score.shape[1]) - 1, 1)[:, :NEAR]
    return np.where(np.take_along_axis(score, top, 1) > -np.inf, np.take_along_axis(found, top, 1), -1)


def _rows(shard: pd.DataFrame, near: np.ndarray, seed: int) -> pd.DataFrame:
    return shard.assign(near=list(near.astype(np.int32)), links=list(_with_links(near, seed).astype(np.int32)))


def _refiner(seed: int):
    """Replaces worse neighbours by nearer ones among the neighbours' neighbours."""
    def refine(shard: pd.DataFrame, hops: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        x, near = np.stack(shard["vector"]).astype(np.float32), np.stack(shard["near"])
        if len(hops):
            order = np.argsort(hops["of"].to_numpy(), kind="stable")
            node, lists = hops["of"].to_numpy()[order], np.stack(hops["theirs"].to_numpy()[order])
            place = np.arange(len(node)) - np.searchsorted(node, node)
            found = np.full((len(x), HOPS, lists.shape[1]), -1, np.int32)
            found[node, place] = lists
            for a in range(0, len(x), 256):
                rows = np.arange(a, min(a + 256, len(x)))
                near[rows] = _nearest(x, rows, np.hstack([near[rows], found[rows].reshape(len(rows), -1)]))
        return _rows(shard, near, seed)

    return refine


def build_graph(vectors: DataFrame, rounds: int = 6, shard_rows: int = 8_192, copies: int = 21) -> DataFrame:
    """Neighbour graph of (id, vector), one node per different vector: its smallest
    ids, its nearest nodes in the shard, and those with some that point back.
    Every round is written to the shared folder."""
    spark = vectors.sparkSession
    shards = max(1, -(-vectors.count() // shard_rows))
    schema = GRAPH.format(kind=dict(vectors.dtypes)["vector"][6:-1])

    def start(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first", ignore_index=True).drop(columns="first").assign(node=np.arange(len(shard), dtype=np.int32))
        x = np.stack(shard["vector"]).astype(np.float32)
        random = np.random.default_rng(len(x)).integers(0, len(x), (len(x), 2 * NEAR))
        near = _nearest(x, np.arange(len(x)), random)
        return _rows(shard, near, 0)[["shard", "node", "ids", "vector", "near", "links"]]

    nodes = in_shards(distinct_vectors(vectors, copies), shards, "vector").withColumn("first", F.col("ids")[0])
    graph = _written(nodes.groupBy("shard").applyInPandas(start, schema))
    for n in range(1, rounds + 1):
        real = F.filter("links", lambda m: m >= 0)
        some = graph.select("shard", "node", F.explode(F.slice(F.shuffle(real, n), 1, HOPS)).alias("other"))
        theirs = graph.select("shard", F.col("node").alias("other"), "links")
        hops = some.join(theirs, ["shard", "other"]).select("shard", "node", "links").toDF("in_shard", "of", "theirs")
        graph = _written(graph.groupBy("shard").cogroup(hops.groupBy("in_shard")).applyInPandas(_refiner(n), schema))
    return graph


def _written(graph: DataFrame) -> DataFrame:
    path = new_run_path(graph.sparkSession, "graph")
    graph.write.parquet(path)
    return graph.sparkSession.read.schema(graph.schema).parquet(path)


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, step: int = 8) -> np.ndarray:
    """For each query the best ``beam`` nodes that a greedy walk meets (-1: none)."""
    n, rows = len(x), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for "none"
    seen[:, n] = True
    nodes = np.repeat(np.arange(0, n, max(1, n // 64))[None], len(queries), 0)
    seen[rows, nodes] = True
    score = np.einsum("bkd,bd->bk", x[nodes], queries)
    waiting = np.ones(nodes.shape, bool)
    while waiting.any():
        rank = np.where(waiting, score, -np.inf)
        pick = np.argpartition(-rank, min(step, rank.shape[1]) - 1, 1)[:, :step]
        real = np.take_along_axis(rank, pick, 1) > -np.inf
        waiting[rows, pick] = False
        new = np.where(real[:, :, None], links[np.take_along_axis(nodes, pick, 1)], -1).reshape(len(queries), -1)
        new = np.sort(np.where(new < 0, n, new), 1)
        fresh = ~seen[rows, new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[rows, new] = True
        found = np.full(new.shape, -np.inf, np.float32)
        at = np.nonzero(fresh)
        found[at] = np.einsum("kd,kd->k", x[new[at]], queries[at[0]])
        nodes, score = np.hstack([nodes, new]), np.hstack([score, found])
        waiting = np.hstack([waiting, fresh])
        if nodes.shape[1] > beam:
            top = np.argpartition(-score, beam - 1, 1)[:, :beam]
            nodes, score, waiting = (np.take_along_axis(a, top, 1) for a in (nodes, score, waiting))
    return np.where(score > -np.inf, nodes, -1)


def nearest_neighbours(graph: DataFrame, queries: DataFrame, k: int = 20, beam: int = 112,
                       block_rows: int = 4_096) -> DataFrame:
    """For each query (id, vector) the ``k`` largest inner products found in the
    graph, itself left out, ties to smaller ids: (query_id, rank, vec_id, score).
    Scores are computed in double precision from the vectors as given."""
    shards = (graph.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(1, -(-queries.count() // block_rows))
    everywhere = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [0], "vec_id": [0], "score": [0.0]}).iloc[:0]]
        if len(shard) and len(asked):
            shard = shard.sort_values("node", ignore_index=True)
            exact, links = np.stack(shard["vector"]).astype(np.float64), np.stack(shard["links"])
            x, ids = exact.astype(np.float32), shard["ids"].to_numpy()
            for a in range(0, len(asked), 128):
                some = asked.iloc[a:a + 128]
                q = np.stack(some["vector"]).astype(np.float64)
                row, place = np.nonzero((nodes := walk(x, links, q.astype(np.float32), beam)) >= 0)
                node = nodes[row, place]
                score = np.einsum("kd,kd->k", exact[node], q[row])
                times = np.fromiter((len(ids[m]) for m in node), np.int64, len(node))
                out = pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy()[row], times),
                                    "vec_id": np.concatenate([ids[m] for m in node]), "score": np.repeat(score, times)})
                out = out[out["query_id"] != out["vec_id"]]
                parts.append(out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                             .groupby("query_id").head(k))
        return pd.concat(parts)

    found = everywhere.groupBy("shard", "block").cogroup(
        query_blocks(queries, shards, blocks).groupBy("shard", "block")).applyInPandas(
            search, "query_id long, vec_id long, score double")
    return best_ranked(found, k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest found for every twentieth embedding among all others."""
    vectors = (spark.read.parquet(f"{tables_dir}/embeddings.parquet")
               .where(is_usable("embedding") & F.exists("embedding", lambda x: x != 0))
               .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return nearest_neighbours(build_graph(vectors), vectors.where(F.col("id") % 20 == 0))
