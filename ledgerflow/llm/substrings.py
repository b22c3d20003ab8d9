"""Removing passages that repeat across or within documents.

Every window of ``window`` words belongs to the smallest of its short word groups,
its anchor, so equal windows have equal anchors. Following windows with one anchor
form a segment. Segments whose anchor occurs once hold nothing repeated, and of
equal segments all but the first are repeats. Different segments with a common
anchor may still share windows: they meet in a shard, are put into a compressed
FM-index, and each is searched backward for the earliest match of its windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.fm_index import FmIndex
from ledgerflow.llm.graph import _written
from ledgerflow.llm.text import Words, range_hashes, shingle_hashes, split_words, text_blocks, word_hashes

ANCHOR_WORDS = 8  # longer groups seldom repeat by chance, however large the corpus
SHARD_WORDS = 300_000  # words of one index; bounds what a task holds, whatever the window
_PLACE_BITS = 28


def segments(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, anchor, content) of each segment of a block."""
    groups = shingle_hashes(hashes, ANCHOR_WORDS)
    none = np.empty(0, np.int64)
    if len(hashes) < window:
        return none, none, none, none, none
    place = np.arange(len(groups), dtype=np.uint64)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least, size, span = (groups & ~low) | place, 1, window - ANCHOR_WORDS + 1
    while size < span:  # the smallest of ``size`` groups, joined with the next ones
        more = min(size, span - size)
        least = np.minimum(least[:len(least) - more], least[more:])
        size += more
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    whole = np.arange(len(anchor)) + window <= bounds[text + 1]
    begins = np.flatnonzero(whole & np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]))
    ends = np.flatnonzero(whole & np.append((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[1:], True)) + 1
    content = range_hashes(hashes, begins, ends + window - 1)
    return text[begins], begins - bounds[text[begins]], ends - begins, groups[anchor[begins]].view(np.int64), content.view(np.int64)


def _find_segments(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                words = split_words(texts)
                text, start, n, anchor, content = segments(word_hashes(words), words.bounds, window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                     pa.array(anchor), pa.array(content)], ["id", "start", "n", "anchor", "content"])

    return docs.mapInArrow(find, f"id {dict(docs.dtypes)['id']}, start int, n int, anchor long, content long")


def _fetch_words(asked: DataFrame, window: int, single: bool) -> DataFrame:
    """Word hashes of the (start, n) segments listed with each text; ``single``
    gives a row per window instead, with a hash of its words."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [c.to_pylist() for c in batch.columns[2:]]
            for first, texts in text_blocks(batch.column(1)):
                words = split_words(texts)
                hashes = word_hashes(words)
                rows = [(first + k, words.bounds[k], *x) for k in range(len(texts))
                        for x in zip(*(c[first + k] for c in lists))]
                if single:
                    rows = [(row, begin, anchor, start + k, 1) for row, begin, anchor, start, n in rows for k in range(n)]
                if not rows:
                    continue
                row, begin, anchor, start, n = map(np.array, zip(*rows))
                parts = [hashes[a:b].tobytes() for a, b in zip(begin + start, begin + start + n + window - 1)]
                if single:
                    anchor = range_hashes(hashes, begin + start, begin + start + window).view(np.int64)
                    parts = [None] * len(parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                     pa.array(anchor, pa.int64()), pa.array(parts, pa.binary())], ["id", "start", "n", "anchor", "words"])

    return asked.mapInArrow(fetch, f"id {dict(asked.dtypes)['id']}, start int, n int, anchor long, words binary")


def _search_shard(window: int):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        """Windows of the shard's segments that start earlier in another one."""
        shard = shard.sort_values(["id", "start"], ignore_index=True)
        sizes = shard["n"].to_numpy() + window - 1
        begin = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.zeros(int((sizes + 1).sum()), np.int64)
        inside = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
        symbols[inside] = np.unique(np.frombuffer(b"".join(shard["words"]), np.uint64), return_inverse=True)[1] + 1
        of = np.repeat(np.arange(len(shard)), shard["n"])
        offset = np.arange(len(of)) - np.repeat(np.cumsum(shard["n"]) - shard["n"], shard["n"]).to_numpy()
        places = begin[of] + offset
        again = FmIndex(symbols, window).earliest(symbols, places) < places
        found = shard.loc[of[again], ["id", "start"]]
        return found.assign(start=found["start"] + offset[again], n=1)

    return search


def repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """From (id, text): (id, start, n), runs of ``n`` windows from word ``start`` on
    whose words also start earlier, in a smaller id or further up."""
    id_type = dict(docs.dtypes)["id"]
    # Joins with texts are merge joins at every size: what is joined grows with the corpus.
    found = _find_segments(docs, window)
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    shared = _written(found.join(anchors, "anchor"), "segments")
    firsts = _written(shared.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "n")).alias("first")), "firsts")
    copies = (shared.join(firsts, ["anchor", "content"]).where(F.struct("id", "start") != F.struct("first.id", "first.start"))
              .select("id", "start", "n"))

    variants = (firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"),
                                             F.sum(F.col("first.n") + (window - 1)).alias("words"))
                .where("variants > 1").drop("variants"))
    asked = firsts.join(variants, "anchor").select("anchor", "first.*", "words")

    def with_text(some: DataFrame) -> DataFrame:
        lists = some.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("x"))
        return docs.join(lists.hint("merge"), "id").select("id", "text", "x.anchor", "x.start", "x.n")

    few = _fetch_words(with_text(asked.where(F.col("words") <= SHARD_WORDS)), window, single=False)
    words = asked.agg(F.sum(F.col("n") + (window - 1))).first()[0] or 0
    shards = max(1, -(-words // SHARD_WORDS))
    partial = (few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
               .applyInPandas(_search_shard(window), f"id {id_type}, start int, n int"))
    repeats = copies.union(partial)
    many = asked.where(F.col("words") > SHARD_WORDS)
    if not many.isEmpty():  # too many segments around one anchor for one index: their windows are joined by content
        windows = _written(_fetch_words(with_text(many), window, single=True).drop("words"), "windows")
        earliest = windows.groupBy("anchor").agg(F.min(F.struct("id", "start")).alias("first"))
        repeats = repeats.union(windows.join(earliest, "anchor").where(F.struct("id", "start") != F.col("first"))
                                .select("id", "start", "n"))
    return repeats


def kept_texts(texts: list[bytes], words: Words, gone: np.ndarray, joined: bool) -> list[bytes]:
    """Each text without the words marked ``gone`` and the blank behind each of them;
    or, ``joined``, the words that stay with one space between them."""
    chosen = ~gone if joined else gone
    marks = np.zeros(len(words.data) + 1, np.int8)
    marks[words.start[chosen]] += 1
    marks[words.end[chosen] + 1] -= 1
    inside = np.cumsum(marks, dtype=np.int8)[:-1].astype(bool)
    data = words.data.copy()
    if joined:
        data[words.end] = 32
    keep = inside if joined else ~inside
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])  # every text is followed by one more blank
    out = []
    for a, b in zip(edges, edges[1:]):
        kept = data[a:b][keep[a:b]].tobytes()
        out.append(kept[:-1] if joined or keep[b - 1] else kept)
    return out


def remove_passages(docs: DataFrame, window: int = 20, joined: bool = False, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row: id, ``text`` without repeated passages, ``n_words`` and ``n_removed``.

    A word goes if it lies in ``window`` following words of its text that also start
    earlier, in a text with a smaller id or further up. A word is cut together with
    the blank behind it; ``joined`` gives the words that stay with one space between
    them instead. A null text is empty. Ids must be different; the text of a row
    with a null id stays whole and is not compared."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    runs = repeated_passages(source.where("id is not null"), window).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("x"))
    marked = source.join(runs.hint("merge"), "id", "left").select("id", "text", "x.start", "x.n")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                words = split_words(texts)
                starts, sizes = (batch.column(k).slice(first, len(texts)) for k in (2, 3))
                times = starts.value_lengths().fill_null(0).to_numpy()
                start = starts.flatten().to_numpy() + np.repeat(words.bounds[:-1], times)
                edges = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + sizes.flatten().to_numpy() + window - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                before = np.append(0, np.cumsum(gone))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(kept_texts(texts, words, gone, joined), pa.binary()),
                     pa.array(np.diff(words.bounds)), pa.array(before[words.bounds[1:]] - before[words.bounds[:-1]])],
                    ["id", "text", "n_words", "n_removed"])

    id_type = dict(source.dtypes)["id"]
    return (marked.mapInArrow(remove, f"id {id_type}, text binary, n_words long, n_removed long")
            .select(F.col("id").alias(doc_id), F.col("text").cast("string").alias(text), "n_words", "n_removed"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 20 words that occurred before, as a digest
    of its remaining words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_passages(docs, joined=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
