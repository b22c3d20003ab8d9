"""Groups of near-duplicate texts: a Jaccard join over word shingles.

Texts with equal shingle sets are joined first. Min-hash keys then bring possible
partners together: texts that share a key, directly or through others, form a
cluster, cut into bounded shards. In a shard the texts are leaves of a signature
tree whose nodes hold the combined bitmaps and size ranges of all below. Two
traversals at once compare nodes and drop every pair that cannot overlap enough;
the leaf pairs left are compared exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graph import _written, components
from ledgerflow.llm.text import mix, shingle_hashes, split_words, text_blocks, word_hashes

#: Texts at 85 % share none of these keys once in about 10^8 pairs.
KEYS, KEY_HASHES = 24, 4
CHUNK = 512
PIVOTS = 8  # texts of a large cluster that are compared with all others first
FANOUT = 4
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = mix(np.arange(1, KEYS * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's different shingles of ``width`` words, A-Z in
    lower case; a shorter text is one shingle, one without words has none."""
    words = split_words([t.translate(_LOWER) for t in texts])
    hashes = word_hashes(words)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        out.append(np.unique(shingle_hashes(hashes[a:b], max(1, min(width, int(b - a))))))
    return out


def _keys(shingles: np.ndarray) -> np.ndarray:
    """Each key combines the smallest values of some independent hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[a:a + 4096] * _FACTORS[:, None]).min(1), out=least)
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    for part in least.reshape(KEYS, KEY_HASHES).T:
        keys = mix(keys ^ part)
    return keys.view(np.int64)


def describe_texts(docs: DataFrame, width: int) -> DataFrame:
    """Per (id, text): id, ``n_shingles``, ``same`` (a digest of the set) and ``keys``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(texts, width)
                digests = [mix(s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s).tobytes() if len(s) else None
                           for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()),
                     pa.array([_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "same", "keys"])

    return docs.mapInArrow(describe, f"id {dict(docs.dtypes)['id']}, n_shingles long, same binary, keys array<long>")


class SignatureTree:
    """Levels of nodes over texts, similar ones side by side; the last is the root."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, n = sets, len(sets)
        sizes = np.array(list(map(len, sets)))
        self.order = np.lexsort((sizes, [s[0] for s in sets]))
        bits = 1 << int(np.clip(np.ceil(np.log2(4 * sizes.max())), 10, 18))
        signature = np.zeros((n, bits // 8), np.uint8)
        for row, k in enumerate(self.order):
            flags = np.zeros(bits, bool)
            flags[(mix(sets[k]) % np.uint64(bits)).astype(np.int64)] = True
            signature[row] = np.packbits(flags)
        signature = signature.view(np.uint64)
        sizes = sizes[self.order]
        folded = sizes - np.bitwise_count(signature).sum(1)  # shingles that fell on a bit already set
        self.levels = [(signature, sizes, sizes, folded)]
        while len(self.levels[-1][1]) > 1:
            signature, low, high, folded = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(signature, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(folded, at)))

    def candidates(self, a: np.ndarray, b: np.ndarray, level: int, share: int) -> Iterator[tuple[int, int]]:
        """Leaf pairs below the node pairs (a, b) that may reach ``share`` percent."""
        signature, low, high, folded = self.levels[level]
        width = max(1, (1 << 21) // signature.shape[1])
        for at in range(0, len(a), width):
            x, y = a[at:at + width], b[at:at + width]
            fits = (100 * high[x] >= share * low[y]) & (100 * high[y] >= share * low[x])
            x, y = x[fits], y[fits]
            most = np.bitwise_count(signature[x] & signature[y]).sum(1) + np.minimum(folded[x], folded[y])
            fits = (100 + share) * most >= share * (low[x] + low[y])
            x, y = x[fits], y[fits]
            if level == 0:
                yield from zip(self.order[x[x != y]].tolist(), self.order[y[x != y]].tolist())
            elif len(x):
                children = np.arange(FANOUT)
                p = np.repeat(x[:, None] * FANOUT + children, FANOUT, 1).ravel()
                q = np.tile(y[:, None] * FANOUT + children, FANOUT).ravel()
                real = (p <= q) & (np.maximum(p, q) < len(self.levels[level - 1][1]))
                yield from self.candidates(p[real], q[real], level - 1, share)


def linked(a: np.ndarray, b: np.ndarray, share: int) -> bool:
    """Whether two sorted sets reach ``share`` percent of their union."""
    common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return 100 * common >= share * (len(a) + len(b) - common)


def group_texts(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = SignatureTree(sets)
    zero = np.zeros(1, np.int64)
    for x, y in tree.candidates(zero, zero, len(tree.levels) - 1, share):
        p, q = find(x), find(y)
        if p != q and linked(sets[x], sets[y], share):
            root[max(p, q)] = min(p, q)
    return np.array([find(x) for x in range(len(sets))])


def rare_shingles(sets: list[np.ndarray], pivots: list[np.ndarray], share: int, least: int) -> list[np.ndarray]:
    """Of each set as many shingles as a partner of at least ``least`` shingles can lack,
    and one more; those that fewest ``pivots`` hold come first. Two linked sets have one
    of them in common, as both are taken in the same order."""
    known, held = np.unique(np.concatenate(pivots), return_counts=True)
    found = []
    for own in sets:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        often = np.where(known[at] == own, held[at], 0)
        common = max(-(-share * len(own) // 100), -(-share * (len(own) + least) // (100 + share)))
        found.append(own[np.lexsort((own, often))[:max(1, len(own) + 1 - common)]].view(np.int64))
    return found


def _outside_largest(grouped: DataFrame) -> DataFrame:
    """Ids of the texts outside their cluster's largest group around one pivot."""
    parts = (grouped.groupBy("root", "chunk", "a")
             .agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("is_pivot"), F.col("id"))).alias("pivots"))
             .select("root", "chunk", "a", "n", F.explode("pivots").alias("pivot")))
    sizes = parts.groupBy("root", "pivot").agg(F.sum("n").alias("n"))
    largest = sizes.groupBy("root").agg(F.max(F.struct("n", "pivot")).alias("of")).select("root", "of.pivot")
    return (grouped.join(parts.join(largest, ["root", "pivot"]), ["root", "chunk", "a"], "left_anti")
            .select("id").distinct())


def _visits(grouped: DataFrame, apart: DataFrame) -> DataFrame:
    """(root, chunk, id): the other chunks that hold a rare shingle of a text set apart."""
    rare = grouped.select("root", "chunk", "id", F.explode("rare").alias("shingle"))
    holders = rare.select("root", "shingle", "chunk").distinct()
    several = holders.groupBy("root", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    visitors = rare.join(apart, "id", "left_semi").join(several, ["root", "shingle"]).withColumnRenamed("chunk", "own")
    return (visitors.join(holders, ["root", "shingle"]).where("chunk != own")
            .groupBy("root", "chunk", "id").agg(F.count(F.lit(1))).select("root", "chunk", "id"))


def near_duplicate_groups(docs: DataFrame, share: int = 85, width: int = 4, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``, the smallest id among the
    texts it is linked with, directly or through others (itself included).

    Two texts are linked if their sets of ``width``-word shingles share at least
    ``share`` percent of their union. Texts without words are linked with nothing.
    Ids must be different. A row with a null id is linked with nothing, and its
    ``component_id`` is null.

    A cluster larger than a chunk is compared in three steps, so that no task holds
    it whole: every chunk together with a few texts of the cluster, its pivots; then
    all texts outside the largest group around a pivot, in blocks no larger than a
    chunk, against every other chunk that holds one of their rare shingles; then the
    groups that turned out linked are put together. A copy with many changes of its own
    has no rare shingle in common with others and meets none of them."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    known = _written(describe_texts(source, width), "shingles")
    first = known.where("same is not null and id is not null").groupBy("same", "n_shingles").agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
    keyed = first.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    clusters = components(keyed.join(shared, "key").select("a", F.col("id").alias("b")))

    sizes = (clusters.join(first.select(F.col("first").alias("node"), "n_shingles"), "node").groupBy("root")
             .agg(F.count(F.lit(1)).alias("size"), F.min("n_shingles").alias("least")))
    members = (source.join(clusters.withColumnRenamed("node", "id").hint("merge"), "id").join(sizes, "root")
               .withColumn("chunks", F.ceil(F.col("size") / CHUNK).cast("int"))
               .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")))
    is_pivot = (F.col("id") == F.col("root")) | (F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks") * CHUNK) < PIVOTS)
    members = _written(members.select("root", "chunks", "chunk", "id", is_pivot.alias("is_pivot"), "least", "text"), "clusters")
    pivots = (members.where("chunks > 1 and is_pivot")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    shards = max(1, -(-members.count() // CHUNK))
    id_type = dict(source.dtypes)["id"]

    def in_groups(rows: DataFrame, *by: str | Column) -> DataFrame:
        def group(shard: pd.DataFrame) -> pd.DataFrame:
            found = []
            for _, part in shard.groupby(["root", "chunk"]):
                part = part.drop_duplicates("id").sort_values("id", ignore_index=True)
                sets = [s for a, b in text_blocks(pa.array(part["text"], pa.string())) for s in shingle_sets(b, width)]
                ids, pivots = part["id"].to_numpy(), np.flatnonzero(part["is_pivot"])
                split = part["chunks"].iloc[0] > 1 and len(pivots) > 0
                rare = rare_shingles(sets, [sets[k] for k in pivots], share, part["least"].iloc[0]) if split else [[]] * len(sets)
                found.append(part[["root", "chunks", "chunk", "id", "is_pivot"]].assign(a=ids[group_texts(sets, share)], rare=rare))
            return pd.concat(found)

        return rows.groupBy(*by).applyInPandas(
            group, f"root {id_type}, chunks int, chunk int, id {id_type}, is_pivot boolean, a {id_type}, rare array<long>")

    shard = F.pmod(F.xxhash64("root", "chunk"), F.lit(shards)).alias("shard")
    grouped = _written(in_groups(members.unionByName(pivots), shard), "grouped")
    links = grouped.select("a", F.col("id").alias("b"))
    apart = _written(_outside_largest(grouped.where("chunks > 1")), "apart")
    if not apart.isEmpty():
        large = members.where("chunks > 1")
        visits = _written(_visits(grouped.where("chunks > 1"), apart), "visits")
        blocks = visits.groupBy("root", "chunk").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("blocks"))
        visitors = (visits.join(blocks, ["root", "chunk"])
                    .withColumn("block", F.pmod(F.xxhash64("id", "chunk"), F.col("blocks")).cast("int"))
                    .join(large.select("id", "chunks", "is_pivot", "least", "text").hint("merge"), "id"))
        hosts = (large.join(blocks, ["root", "chunk"])
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        met = in_groups(hosts.unionByName(visitors).drop("blocks"), "root", "chunk", "block")
        links = links.union(met.select("a", F.col("id").alias("b")))
    roots = components(links).toDF("first", "root")
    classes = first.select("same", "n_shingles", "first").join(roots, "first", "left")
    return (known.select("id", "n_shingles", "same").join(
                classes.select("same", "n_shingles", F.coalesce("root", "first").alias("component_id")),
                ["same", "n_shingles"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
