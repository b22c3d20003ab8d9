"""The prefix trie of conversations, built from containers that burst.

A trie head stands for a sequence of first turns; its container holds all
conversations that begin with it. Containers with too many turns burst: their
conversations move on to new heads, one for each next turn. What all of a container's
conversations share is skipped in one step. The containers left are spread over tasks,
sorted, and swept into nodes. The nodes above them, where containers burst, are then
added up from below. Equal conversations count as one path with a number of members."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.graph import _written

CONTAINER_TURNS = 100_000
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["first", "depth", "parent", "n", "children", "leaves", "saved", "ends"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                       turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, turns, path): each conversation's turns in order, as a digest of role and
    text and the number of words, and a digest of all of them. They begin with the root,
    a turn without text. See :func:`prefix_trie` for odd rows."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    found = (turns.where(F.col(conv_id).isNotNull())
             .select(F.col(conv_id).alias("conv"), F.struct(
                 F.col(turn).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("id"),
                 F.regexp_count(text, F.lit(_WORD)).alias("words")).alias("turn"))
             .groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        found = conversations.select(F.col(conv_id).alias("conv")).where("conv is not null").distinct().join(found, "conv", "left")
    root = F.array(F.struct(F.lit("").alias("id"), F.lit(0).alias("words")))
    own = F.transform("turns", lambda x: F.struct(x["id"].alias("id"), x["words"].alias("words")))
    found = found.withColumn("turns", F.when(F.col("turns").isNull(), root).otherwise(F.concat(root, own)))
    return found.withColumn("path", F.md5(F.array_join("turns.id", "")))


def _members(paths: DataFrame) -> DataFrame:
    """(path, n, first, ends): how many conversations a path has, the smallest, and a
    digest of all their ids in order. Ids are first joined in pieces, range by range, so
    that a path with very many conversations is read by many tasks."""
    id_type = dict(paths.dtypes)["conv"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, ids = batch.column(0).to_pylist(), batch.column(1)
            cuts = [0, *(k for k in range(1, len(path)) if path[k] != path[k - 1]), len(path)]
            spelled = ids.cast(pa.string()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path[a] for a in cuts[:-1]]), ids.take(pa.array(cuts[:-1])),
                 pa.array([b - a for a, b in zip(cuts, cuts[1:])]), pa.array([",".join(spelled[a:b]) for a, b in zip(cuts, cuts[1:])])],
                ["path", "first", "n", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = digest = None
        for batch in batches:
            done = []
            for path, first, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if last and path == last[0]:
                    digest.update(f",{ids}".encode())
                    last[1] += n
                    continue
                if last:
                    done.append([*last, digest.hexdigest()])
                last, digest = [path, n, first], hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["path", "n", "first", "ends"])
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], ["path", "n", "first", "ends"])

    joined = (paths.select("path", "conv").repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
              .mapInArrow(pieces, f"path string, first {id_type}, n long, ids string"))
    return (joined.repartition("path").sortWithinPartitions("path", "first")
            .mapInArrow(digests, f"path string, n long, first {id_type}, ends string"))


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """Containers of at most ``limit`` turns or one path; for each round the heads that
    burst, with the turns their paths share; and the paths that end there."""
    waiting = paths.withColumns({"head": F.lit(""), "up": F.lit(None).cast("string"), "depth": F.lit(0)})
    containers, heads, ended = [], [], []
    while True:
        size = F.sum(F.size("turns") - F.col("depth"))
        large = (waiting.groupBy("head", "up", "depth")
                 .agg(F.min("turns").alias("low"), F.max("turns").alias("high"), size.alias("size"))
                 .where((F.col("size") > limit) & (F.col("low") != F.col("high"))))
        same = F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b))
        large = large.withColumn("shared", (F.array_position(same, F.lit(False)) - 1).cast("int")).select(
            "head", "up", "depth", "shared", F.expr("slice(low.words, depth + 1, shared - depth)").alias("words"))
        large = _written(large, "burst_heads")
        if large.isEmpty():
            return reduce(DataFrame.union, [*containers, waiting]), heads, ended
        dealt = _written(waiting.join(large.select("head", "shared"), "head", "left"), "burst_paths")
        containers.append(dealt.where("shared is null").select(waiting.columns))
        heads.append(large)
        ended.append(dealt.where("size(turns) = shared").select(F.col("head").alias("up"), "n", "first", "ends"))
        passed = F.expr("array_join(slice(turns.id, depth + 1, shared + 1 - depth), '')")
        waiting = dealt.where("size(turns) > shared").withColumns(
            {"up": F.col("head"), "head": F.md5(F.concat("head", passed)), "depth": F.col("shared")}).select(waiting.columns)


def _swept(containers: DataFrame) -> DataFrame:
    """All nodes of each container, from one pass over its sorted paths. ``up`` is set
    for the topmost, whose parent lies above."""
    id_type = dict(containers.dtypes)["first"]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*_NODE, "up"]
        types: list[pa.DataType] = []
        ready: list[dict] = []
        branch: list[dict] = []  # from the container's topmost node to the last path's end
        head, last = None, []

        def close() -> None:
            node = branch.pop()
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["n"] - 1) * node["words"]
            for child in node["below"]:
                child["parent"] = node["first"]
            ready.extend(node.pop("below"))
            if branch:
                above = branch[-1]
                above["first"] = node["first"] if above["first"] is None else min(above["first"], node["first"])
                for name in ("n", "leaves", "saved"):
                    above[name] += node[name]
                above["children"] += 1
                above["below"].append(node)
            else:
                ready.append(node)

        def flush() -> pa.RecordBatch:
            rows, ready[:] = ready[:], []
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(names, types)], names)

        for batch in batches:
            ids = batch.schema.field("first").type
            types = [ids, pa.int64(), ids, *[pa.int64()] * 4, pa.string(), pa.string()]
            for own, up, depth, turns, words, n, first, ends in zip(*(c.to_pylist() for c in batch.columns)):
                same = depth
                if own == head:
                    while same < len(last) and last[same] == turns[same]:
                        same += 1
                while len(branch) > (same - depth if own == head else 0):
                    close()
                for k in range(same, len(turns)):
                    branch.append({"depth": k, "words": words[k], "first": None, "parent": None, "n": 0, "children": 0,
                                   "leaves": 0, "saved": 0, "ends": None, "up": up if k == depth else None, "below": []})
                branch[-1].update(n=n, first=first, ends=ends)
                head, last = own, turns
                if len(ready) > 10_000:
                    yield flush()
        while branch:
            close()
        if ready:
            yield flush()

    return (containers.repartition("head").sortWithinPartitions("head", "turns")
            .select("head", "up", "depth", "turns.id", "turns.words", "n", "first", "ends")
            .mapInArrow(sweep, f"first {id_type}, depth long, parent {id_type}, n long, children long, leaves long, "
                               "saved long, ends string, up string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = CONTAINER_TURNS,
                conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each different sequence of first turns, from the empty one on.

    ``conv_id`` is the smallest conversation that begins with it, ``depth`` its number of
    turns, ``parent_conv_id`` the parent's ``conv_id``, ``n_convs`` how many begin with it,
    ``n_children`` and ``n_leaves`` count the nodes right below and those below without
    children (a childless node is its own leaf). ``saved_tokens`` are the words that need
    no second reading if shared turns are read once, over all nodes from here down;
    ``ends_sha256`` digests the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal numbers keep a fixed order. A null
    role or text is empty. ``conversations`` may name some that have no turns. Rows without
    a conversation id take no part. No conversations give no rows. One conversation's turns
    are held together (50 bytes each), all others spread however many share a turn."""
    paths = _written(conversation_paths(turns, conversations, conv_id, turn, role, text), "paths")
    distinct = paths.groupBy("path").agg(F.first("turns").alias("turns")).join(_members(paths), "path").drop("path")
    containers, heads, ended = _burst(_written(distinct, "distinct_paths"), limit)
    nodes = [_written(_swept(containers), "nodes")]
    tops = [nodes[0].where("up is not null").select("up", "first", "n", "leaves", "saved")]
    branches = []
    for burst, ends in zip(reversed(heads), reversed(ended)):
        none = F.lit(0).cast("long")
        below = reduce(DataFrame.union, [x.select("*", F.lit(None).cast("string").alias("ends"), F.lit(1).alias("node")) for x in tops])
        below = below.union(ends.select("up", "first", "n", none, none, "ends", F.lit(0)))
        total = below.groupBy(F.col("up").alias("head")).agg(
            F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("node").alias("children"), F.sum("leaves").alias("leaves"),
            F.sum("saved").alias("saved"), F.max("ends").alias("ends"))
        chain = burst.join(total, "head").select("*", F.posexplode("words").alias("place", "own"))
        upward = Window.partitionBy("head").orderBy(F.desc("place"))
        is_last, is_first = F.col("place") == F.col("shared") - F.col("depth") - 1, F.col("place") == 0
        found = _written(chain.withColumn("below", F.sum("own").over(upward)).select(
            "first", (F.col("depth") + F.col("place")).cast("long").alias("depth"), F.when(~is_first, F.col("first")).alias("parent"),
            "n", F.when(is_last, F.col("children")).otherwise(1).alias("children"), "leaves",
            (F.col("saved") + (F.col("n") - 1) * F.col("below")).alias("saved"), F.when(is_last, F.col("ends")).alias("ends"),
            F.when(is_first, F.col("up")).alias("up"), F.when(is_last, F.col("head")).alias("head")), "nodes")
        nodes.append(found.drop("head"))
        tops.append(found.where("up is not null").select("up", "first", "n", "leaves", "saved"))
        branches.append(found.where("head is not null").select(F.col("head").alias("up"), F.col("first").alias("above")))
    found = reduce(DataFrame.union, nodes)
    if branches:
        found = found.join(reduce(DataFrame.union, branches), "up", "left").withColumn("parent", F.coalesce("parent", "above"))
    return found.select(
        F.col("first").alias(conv_id), "depth", F.col("parent").alias(f"parent_{conv_id}"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
