"""Packing documents into training sequences: concatenate all, cut evenly.

A first pass encodes every document and writes its ids, with the tokens that
precede it in its partition. Prefix sums over the partitions' totals then place
each document in one global stream, and a second pass cuts the stream into
windows of fixed length: one record per piece of a document in a window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import BLOCK_BYTES, compiled, encoded_blocks, row_blocks, tokenizer_file
from ledgerflow.session import new_run_path


def _encode_partition(docs: DataFrame, definition: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_type = dict(docs.select(doc_id).dtypes)[doc_id]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        kind = np.uint16 if max(len(automaton.labels), end_id + 1) <= 1 << 16 else np.uint32
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, found in encoded_blocks(automaton, batch.column(1)):
                own = batch.slice(first, len(found))
                ids = [np.append(x, end_id).astype(kind) for x in found]
                sizes = np.array([len(x) for x in ids], np.int64)
                begins = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array([part] * len(own), pa.int32()), pa.array(begins), pa.array(sizes),
                     pa.array([x.tobytes() for x in ids], pa.binary())], [doc_id, "part", "begin", "doc_tokens", "ids"])

    return docs.select(doc_id, text).mapInArrow(
        encode, f"`{doc_id}` {id_type}, part int, begin long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, definition: str, window: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Only the last sequence can hold fewer than ``window`` tokens."""
    spark = docs.sparkSession
    path = new_run_path(spark, "tokens")
    _encode_partition(docs, definition, end_id, doc_id, text).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    origins = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("origin"))
    placed = (encoded.join(F.broadcast(origins), "part")  # one row per partition of the first pass
              .select(doc_id, (F.col("origin") + F.col("begin")).alias("begin"), "doc_tokens", "ids"))
    id_type = dict(placed.dtypes)[doc_id]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in row_blocks(batch.column(2).to_numpy(), BLOCK_BYTES):
                own = batch.slice(first, end - first)
                rows, starts, lengths, places, pieces = [], [], [], [], []
                for row, (begin, size, raw) in enumerate(zip(*(own.column(k).to_pylist() for k in (1, 2, 3)))):
                    ids = np.frombuffer(raw, np.dtype(f"<u{len(raw) // size}")).astype("<u4")
                    edges = [0, *range(window - begin % window, size, window), size]
                    for a, b in zip(edges, edges[1:]):
                        rows.append(row)
                        starts.append(a)
                        lengths.append(b - a)
                        places.append(begin + a)
                        pieces.append(ids[a:b].tobytes())
                place = np.array(places, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(pieces, pa.binary()), own.column(2).take(pa.array(rows)),
                     pa.array(place // window), pa.array(place % window)],
                    [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, f"`{doc_id}` {id_type}, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of
    each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
