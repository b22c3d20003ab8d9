"""Exact search for the largest inner products.

Vectors are banded by length. Every query first searches the longest band, and its
k-th best score there tells how long a vector must be to matter: shorter bands are
skipped whole. Bands are cut into shards, and in a shard vectors are again grouped by
length, longest first. Over the lengths of a group the k-th best score so far is a
threshold on the cosine: above 1 the group is skipped; a high one limits the coordinate
in which the query is strongest; a low one only limits the length. What is left is
verified by its product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graph import _written
from ledgerflow.llm.vectors import best_ranked, distinct_vectors, is_usable

BANDS = 32  # at most, of vectors by length
BUCKET_ROWS = 1024
HIGH_COSINE = 0.6


def _top(query: np.ndarray, row: np.ndarray, score: np.ndarray, need: int) -> tuple[np.ndarray, ...]:
    """For each query the entries that reach its ``need``-th best score."""
    order = np.lexsort((-score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)
    last = np.minimum(first + need, np.searchsorted(query, query, "right")) - 1
    keep = score >= score[last]
    return query[keep], row[keep], score[keep]


def search_shard(vectors: np.ndarray, queries: np.ndarray, need: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query row, vector row, score) holding each query's ``need`` best products
    and all equal to the last, of those that reach ``least``. Integers stay exact:
    as doubles where every sum fits, else as 64-bit integers."""
    bound = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
    kind = np.float64 if bound < 2 ** 53 else np.int64
    x, q = vectors.astype(kind), queries.astype(kind)
    long = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-long, kind="stable")
    x, long = x[order], long[order]
    q_long = np.maximum(np.linalg.norm(queries.astype(np.float64), axis=1), 1e-300)
    strongest = np.abs(queries).argmax(1)
    threshold = least.astype(np.float64)
    kept = tuple(np.empty(0, t) for t in (np.int64, np.int64, kind))
    for a in range(0, len(x), BUCKET_ROWS):
        part, size = x[a:a + BUCKET_ROWS], long[a:a + BUCKET_ROWS]
        cosine = threshold / (q_long * max(size[0], 1e-300)) - 1e-9
        low = np.flatnonzero(cosine < HIGH_COSINE)
        found = []
        if len(low):
            reach = np.searchsorted(-size, -np.maximum(threshold[low] / q_long[low], 0).min() * (1 - 1e-9), "right")
            score = q[low] @ part[:reach].T
            at = np.nonzero(score >= threshold[low][:, None])
            found.append((low[at[0]], a + at[1], score[at]))
        for n in np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1)):
            own = queries[n, strongest[n]] / q_long[n]
            slack = np.sqrt((1 - cosine[n] ** 2) * max(0.0, 1 - own ** 2)) + 1e-9
            near = np.flatnonzero(np.abs(part[:, strongest[n]] / np.maximum(size, 1e-300) - own * cosine[n]) <= slack
                                  + abs(own) * (1 - cosine[n]))
            score = part[near] @ q[n]
            on = score >= threshold[n]
            found.append((np.full(on.sum(), n), a + near[on], score[on]))
        if found:
            kept = _top(*map(np.concatenate, zip(kept, *found)), need)
            enough = np.flatnonzero(np.bincount(kept[0], minlength=len(q)) >= need)
            lowest = np.full(len(q), np.inf)
            np.minimum.at(lowest, kept[0], kept[2])
            threshold[enough] = lowest[enough]
    return kept[0], order[kept[1]], kept[2]


def with_lengths(vectors: DataFrame) -> DataFrame:
    """Add ``length`` and ``dim``, and leave out null vectors and those with a null component."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (vectors.where("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
            .withColumns({"length": F.sqrt(squares), "dim": F.size("vector")}))


def length_bands(vectors: DataFrame, shard_rows: int) -> tuple[DataFrame, list[tuple[int, float, int]]]:
    """The vectors with their ``band``, 0 the longest, and for each band its number,
    greatest length and number of shards. No more than ``BANDS`` rows leave Spark."""
    count = max(1, min(BANDS, -(-vectors.count() // shard_rows)))
    shares = [n / count for n in range(1, count)]
    edges = vectors.agg(F.percentile_approx("length", shares)).first()[0] if shares else []
    banded = vectors.withColumn("band", sum([(F.col("length") < edge).cast("int") for edge in edges], F.lit(0)))
    sizes = banded.groupBy("band").agg(F.max("length"), F.count(F.lit(1))).collect()
    return banded, sorted((band, longest, -(-rows // shard_rows)) for band, longest, rows in sizes)


def visited_bands(queries: DataFrame, bands: list[tuple[int, float, int]]) -> DataFrame:
    """Each query once for every band that can hold a product of at least its ``least``
    (null: any): no product exceeds that of the two lengths."""
    described = F.array(*[F.struct(F.lit(band), F.lit(longest)) for band, longest, _ in bands]).cast(
        "array<struct<band: int, longest: double>>")
    can_reach = lambda band: F.col("least").isNull() | (band["longest"] * F.col("length") * (1 + 1e-9) >= F.col("least"))
    return queries.withColumn("band", F.explode(F.transform(F.filter(described, can_reach), lambda band: band["band"])))


def _search_bands(banded: DataFrame, bands: list[tuple[int, float, int]], queries: DataFrame, k: int,
                  block_rows: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` best of each query in each shard of ``bands``."""
    visits = visited_bands(queries, bands)
    blocks = {band: -(-count // block_rows) for band, count in visits.groupBy("band").count().collect()}
    of_band = lambda numbers: F.array(*[F.lit(numbers.get(n, 1)) for n in range(BANDS)])[F.col("band")]
    shards = of_band({band: count for band, _, count in bands})
    numbered = lambda count: F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))
    candidates = (banded.where(F.col("band").isin(list(blocks)))
                  .withColumn("shard", F.pmod(F.xxhash64("vector", F.lit(1)), shards).cast("int"))
                  .withColumn("block", numbered(of_band(blocks))))
    asked = (visits.withColumn("block", F.pmod(F.xxhash64("id"), of_band(blocks)).cast("int"))
             .withColumn("shard", numbered(shards)))
    keys = ["band", "shard", "block", "dim"]

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, least = asked["id"].to_numpy(), asked["least"].astype("float64").fillna(-np.inf).to_numpy()
        q, row, score = search_shard(np.stack(own["vector"]), np.stack(asked["vector"]), k + 1, least)
        copies = own["ids"].to_numpy()[row]
        times = np.fromiter(map(len, copies), np.int64, len(copies))
        out = pd.DataFrame({"query_id": np.repeat(ids[q], times), "vec_id": np.concatenate([*copies, []]).astype(np.int64),
                            "score": np.repeat(score, times).astype(np.int64)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    return candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384,
                     block_rows: int = 4_096) -> DataFrame:
    """For each query its ``k`` largest inner products with other rows, ties to
    smaller ids: (query_id, rank, vec_id, score).

    Both tables are (id long, vector array<long>); a row is not its own candidate.
    Null vectors, and vectors with a null component, take no part; vectors meet
    only those of the same number of components. Fewer than ``k`` candidates give
    fewer rows, empty tables none."""
    banded, bands = length_bands(_written(with_lengths(distinct_vectors(vectors, k + 1)), "lengths"), shard_rows)
    asked = with_lengths(queries.select("id", "vector"))
    found = best_ranked(_search_bands(banded, bands[:1], asked.withColumn("least", F.lit(None).cast("long")), k, block_rows), k)
    if len(bands) > 1:
        found = _written(found, "longest")
        least = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        others = _search_bands(banded, bands[1:], asked.join(least, "id", "left"), k, block_rows)
        found = best_ranked(found.drop("rank").unionByName(others), k)
    return found


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest products of every hundredth embedding with all others, on a
    grid of 1/1024 per component."""
    usable = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(is_usable("embedding"))
    vectors = usable.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    return largest_products(vectors, vectors.where(F.col("id") % 100 == 0))
