"""Language of a text, also where it changes within the text.

A model holds, for every learned language, log-probabilities of byte trigrams
and the scripts its words are written in. A word's script narrows the candidate
languages, its trigrams score them, and a Viterbi pass with a penalty for every
change labels spans of words. A text's language is the one with most words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import IS_SPACE, Words, split_words, text_blocks

SLOTS = 1 << 16
UNDETERMINED = "und"

#: Scripts by the lead byte of a UTF-8 character; 0 is no letter's script.
SCRIPTS = {"latin": (0xC3, 0xC9), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
           "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9),
           "hangul": (0xEA, 0xED)}
_SCRIPT_OF = np.zeros(256, np.uint8)
_SCRIPT_OF[[*range(65, 91), *range(97, 123)]] = 1
for _n, (_low, _high) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[_low:_high + 1] = _n
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[IS_SPACE] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    log_p: np.ndarray     # (languages, SLOTS + 1); the last column is zero, for blanks
    allowed: np.ndarray   # (scripts + 1, languages), 0 or a large penalty


def _slots(data: np.ndarray) -> np.ndarray:
    """Hashed trigram around each byte; ``SLOTS`` at blanks."""
    low = _LOWER[data]
    tri = low.copy()
    tri[1:] += low[:-1] << 8
    tri[:-1] += low[1:] << 16
    out = (tri * np.uint32(0x9E3779B1)) >> np.uint32(16)
    out[IS_SPACE[data]] = SLOTS
    return out


def _word_scripts(words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT_OF[words.data], words.start) if len(words.start) else np.empty(0, np.uint8)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per language over a task's texts: trigrams, then words by script."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, texts in text_blocks(batch.column(1)):
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(langs[first:], texts):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                words = split_words(own)
                found = np.bincount(_slots(words.data), minlength=SLOTS + 1)[:SLOTS]
                scripts = np.bincount(_word_scripts(words), minlength=len(SCRIPTS) + 1)
                total[lang] = total.get(lang, 0) + np.concatenate([found, scripts])
    for lang, n in total.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())],
            ["lang", "slot", "n"])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         max_rows: int = 20_000) -> LanguageModel:
    """Learn from rows whose language is not null: all of them, or beyond
    ``max_rows`` an even sample of about that many whole texts."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    share = max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    sums = (rows.mapInArrow(_counts, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    n = np.zeros((SLOTS + len(SCRIPTS) + 1, len(languages)))
    n[sums["slot"], np.searchsorted(languages, sums["lang"])] = sums["n"]
    tri, scripts = n[:SLOTS] + 0.5, n[SLOTS:]
    log_p = np.log(tri / tri.sum(0, keepdims=True))
    log_p -= log_p.mean(1, keepdims=True) if languages else 0
    usual = scripts >= 0.01 * scripts[1:].sum(0, keepdims=True)
    usual[:, :] |= ~usual.any(1, keepdims=True)
    usual[0] = True
    return LanguageModel(languages, np.hstack([log_p.T, np.zeros((len(languages), 1))]).astype(np.float32),
                         np.where(usual, 0, -50).astype(np.float32))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """(words, languages): log-likelihood of each word's trigrams against the
    mean of all languages, with languages of other scripts put far behind."""
    if not len(words.start):
        return np.zeros((0, len(model.languages)), np.float32)
    slots = _slots(words.data).astype(np.int64)
    scores = [np.add.reduceat(of_one.take(slots), words.start) for of_one in model.log_p]
    return np.stack(scores, 1) + model.allowed.take(_word_scripts(words), 0)


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float, chunk: int = 64) -> np.ndarray:
    """Label of each word on the best path of its text, where every change of
    label costs ``penalty``.

    Texts are cut into chunks that advance together. A first pass finds, for
    each label before a chunk, the best scores after it; chunks are then chained
    text by text, and a second pass keeps where each label came from. The last
    chunk of a text is filled up with words that score 0 for every label."""
    labels = scores.shape[1]
    sizes = np.diff(bounds)
    per_text = -(-sizes // chunk)
    if not per_text.sum():
        return np.empty(0, np.int64)
    last = np.cumsum(per_text)
    order = np.arange(last[-1]) - np.repeat(last - per_text, per_text)
    word = np.repeat(bounds[:-1], per_text) + order * chunk + np.arange(chunk)[:, None]
    real = word < np.repeat(bounds[1:], per_text)
    padded = np.zeros((labels, len(scores) + 1), np.float32)
    padded[:, :-1] = scores.T
    at = padded[:, np.where(real, word, len(scores))].transpose(1, 0, 2)  # (chunk, labels, chunks)
    ranks = [np.flatnonzero(order == k) for k in range(1, per_text.max())]

    own = np.arange(labels, dtype=np.int16)[:, None]
    best = at[0] - (penalty * (1 - np.eye(labels, dtype=np.float32)))[:, :, None]
    for scored in at[1:]:
        np.maximum(best, best.max(1, keepdims=True) - penalty, out=best)
        best += scored
    before = np.zeros((labels, len(order)), np.float32)
    for on in ranks:
        v = (before[:, None, on - 1] + best[:, :, on - 1]).max(0)
        before[:, on] = v - v.max(0)

    came = np.empty(at.shape, np.int16)
    v = before.copy()
    for t, scored in enumerate(at):
        top = v.max(0) - penalty
        came[t] = np.where(v >= top, own, v.argmax(0))
        np.maximum(v, top, out=v)
        v += scored

    columns = np.arange(len(order))
    end = v.argmax(0)
    entry = np.repeat(own, len(order), 1)
    for back in came[::-1]:
        entry = back[entry, columns]
    for on in ranks[::-1]:
        end[on - 1] = entry[end[on], on]
    out = np.empty(word.shape, np.int16)
    for t in range(chunk - 1, -1, -1):
        out[t] = end
        end = came[t][end, columns]
    return out.T[real.T].astype(np.int64)


def _spans(labels: np.ndarray, languages: list[str]) -> list[dict]:
    cuts = np.flatnonzero(np.diff(labels)) + 1
    firsts, ends = [0, *cuts], [*cuts, len(labels)]
    return [{"first_word": int(a), "n_words": int(b - a), "lang": languages[labels[a]]} for a, b in zip(firsts, ends)]


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
                      penalty: float = 12.0) -> DataFrame:
    """Per row: its id, ``lang_pred``, ``score`` (share of its words with letters
    that lie in spans of that language) and ``spans`` (first word, words, language).

    A text that is null or has no letter is ``und`` with score 0 and no spans, as
    is every text if no language was learned. Repeated ids stay repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = dict(docs.select(doc_id).dtypes)[doc_id]
    spans = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                words = split_words(texts)
                found, score, parts = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
                if model.languages:
                    labels = label_words(word_scores(words, model), words.bounds, penalty)
                    lettered = _word_scripts(words) > 0
                    for d, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                        if not any(map(str.isalpha, texts[d].decode("utf-8", "replace"))):
                            continue
                        n = np.bincount(labels[a:b][lettered[a:b]], minlength=len(model.languages))
                        if not n.any():
                            n = np.bincount(labels[a:b], minlength=len(model.languages))
                        found[d], score[d] = model.languages[n.argmax()], n.max() / n.sum()
                        parts[d] = _spans(labels[a:b], model.languages)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(found, pa.string()), pa.array(score),
                     pa.array(parts, spans)], [doc_id, "lang_pred", "score", "spans"])

    return docs.select(doc_id, text).mapInArrow(
        label, f"`{doc_id}` {id_type}, lang_pred string, score double, "
               "spans array<struct<first_word:int,n_words:int,lang:string>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out``
    marks the fifth (by checksum of the id) that nothing was learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_language_model(docs.where(~held_out))
    return (identify_language(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
