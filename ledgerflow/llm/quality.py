"""Text quality by a factorisation machine.

A text is a sparse vector: how often each hashed word occurs, and statistics of
its structure and size. The machine adds to a linear score the interactions of
all pairs of features, each the product of two low-rank vectors; the sum over
pairs is half of the squared sum minus the sum of squares, so a text is scored
in time linear in its features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import split_words, text_blocks, word_hashes

WORD_SLOTS = 2048
STATISTICS = ("words", "word length", "upper case", "digits", "punctuation", "other symbols", "lines",
              "repeated words", "words equal to the one before", "one-byte words", "not ASCII", "bytes")

_KIND = np.zeros(256, np.uint8)  # 1 upper case, 2 digit, 3 punctuation, 4 other symbol, 5 line feed, 6 not ASCII
_KIND[33:127] = 4
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 3
_KIND[10] = 5
_KIND[128:] = 6


def text_features(texts: list[bytes]) -> np.ndarray:
    """(texts, WORD_SLOTS + statistics); the word part of each row has length 1."""
    words = split_words(texts)
    n, counts = len(texts), np.diff(words.bounds)
    hashes, of = word_hashes(words), np.repeat(np.arange(n), np.diff(words.bounds))
    slots = np.bincount(of * WORD_SLOTS + (hashes % np.uint64(WORD_SLOTS)).astype(np.int64),
                        minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS).astype(np.float32)
    slots /= np.maximum(np.sqrt((slots ** 2).sum(1, keepdims=True)), 1)
    size = np.array([len(t) for t in texts])
    kinds = np.stack([np.bincount(_KIND[np.frombuffer(t, np.uint8)], minlength=7) for t in texts])
    share = kinds / np.maximum(size, 1)[:, None]
    per_word = 1 / np.maximum(counts, 1)
    lengths = words.end - words.start
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((hashes, of))
    again = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    tally = lambda which: np.bincount(of[which], minlength=n) * per_word
    statistics = [np.log1p(counts), np.bincount(of, lengths, n) * per_word, share[:, 1], share[:, 2], share[:, 3],
                  share[:, 4], np.log1p(kinds[:, 5]), np.bincount(of[order][1:][again], minlength=n) * per_word,
                  tally(same), tally(lengths == 1), share[:, 6], np.log1p(size)]
    return np.hstack([slots, np.stack(statistics, 1)]).astype(np.float32)


class QualityModel(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray  # (features, rank)

    def prepare(self, features: np.ndarray) -> np.ndarray:
        x = features.copy()
        x[:, WORD_SLOTS:] = np.clip((x[:, WORD_SLOTS:] - self.center) / self.scale, -4, 4)
        return x

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of good quality for prepared features."""
        pairs = 0.5 * ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs, -30, 30)))


def fit(features: np.ndarray, good: np.ndarray, rank: int = 8, epochs: int = 25, batch: int = 128,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Minimise the logistic loss with Adam over shuffled batches."""
    rng = np.random.default_rng(seed)
    stats = features[:, WORD_SLOTS:]
    size = features.shape[1]
    model = QualityModel(stats.mean(0), stats.std(0) + 1e-3, 0.0, np.zeros(size, np.float32),
                         rng.normal(0, 0.01, (size, rank)).astype(np.float32))
    x = model.prepare(features)
    share = np.clip(good.mean(), 0.01, 0.99)
    weights = [np.array([np.log(share / (1 - share))], np.float32), model.linear, model.factors]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
            step, own = step + 1, x[rows]
            model = model._replace(bias=weights[0][0], linear=weights[1], factors=weights[2])
            miss = (model.score(own) - good[rows]).astype(np.float32)[:, None] / len(rows)
            sums = own @ weights[2]
            slopes = [miss.sum(0), (own * miss).sum(0) + decay * weights[1],
                      own.T @ (miss * sums) - weights[2] * ((own ** 2).T @ miss) + decay * weights[2]]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model._replace(bias=float(weights[0][0]), linear=weights[1], factors=weights[2])


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        label: str = "quality", max_rows: int = 6_000) -> QualityModel:
    """Learn from documents with a 0/1 label: all, or beyond ``max_rows`` labels an
    even sample of about that many. Only their features reach Spark's driver. Without any
    such document the model scores every text 0.5."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("label in (0, 1)")
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)),
                     pa.array([x.tobytes() for x in text_features(texts)], pa.binary())], ["label", "features"])

    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .join(F.broadcast(known), "doc_id")  # at most about max_rows rows
            .select(F.col("label").cast("int"), "text").mapInArrow(describe, "label int, features binary").toPandas())
    size = WORD_SLOTS + len(STATISTICS)
    features = np.array([np.frombuffer(x, np.float32) for x in rows["features"]]).reshape(-1, size)
    if not len(features):
        even = np.ones(len(STATISTICS), np.float32)
        return QualityModel(even, even, 0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32))
    return fit(features, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and ``score`` from 0 to 1; null texts count as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = dict(docs.select(doc_id).dtypes)[doc_id]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                found = model.score(model.prepare(text_features(texts))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(found)],
                                                 [doc_id, "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {id_type}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels;
    ``held_out`` marks the quarter (by checksum of the id) left out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = score_quality(docs, train_quality_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
