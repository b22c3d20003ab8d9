"""Byte-pair encoding and decoding with a deterministic token automaton.

The automaton's states are "the last token was t" and its arcs are tokens. It
starts with one arc per byte, allowed after every token, and grows by one gadget
per merge ``u v -> w``: behind ``u`` the arc ``v`` closes, and where ``u`` was
open a new arc ``w`` opens, whose state is a copy of the one behind ``v``. States
are kept as versions (which gadget copied them, and from what), so the automaton
stays as small as the merge list, and a transition is looked up by walking those
versions. A pre-split word has exactly one path from its first to its last byte:
its encoding. Decoding emits the arcs' labels."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before merging.
PRE_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 7_000_000  # characters of the words whose ids a process keeps: some 140 MB in all
BLOCK_BYTES = 1 << 20   # of texts encoded together


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as the
    characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def arc_labels(spec: dict) -> list[bytes]:
    """What each token id of a tokenizer file spells."""
    to_byte = _byte_of_char()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    labels = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
    for token, i in vocabulary.items():
        if token not in special:
            labels[i] = bytes(map(to_byte.__getitem__, token))
    for token, i in special.items():
        labels[i] = token.encode()
    return labels


class TokenAutomaton:
    """Compiled from the text of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or split["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = arc_labels(spec)
        size = len(self.labels)
        self.ids = {label: i for i, label in enumerate(self.labels) if i not in self.special.values()}
        self._split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

        self.born, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.closed: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            u, v = (model["vocab"][t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self._add_gadget(rank, u, v, self.ids[self.labels[u] + self.labels[v]])
        self.shorter = np.full(size, -1, np.int32)   # the next shorter token that begins a token
        self.length = np.array(list(map(len, self.labels)), np.int32)
        self._build_trie()
        self.known = np.full(1 << 20, -1, np.int64)  # transitions looked up before, by hashed pair
        self.words: dict[str, bytes] = {}            # packed ids of words behind a blank
        self.held = 0                                # characters of those words

    def _build_trie(self) -> None:
        """``step[node, byte]``: the next node, or 0; nodes without children come last."""
        prefixes = {label[:n] for label in self.ids for n in range(len(label))}
        node = {p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))}
        self.inner = len(node)
        for label in self.ids:
            node.setdefault(label, len(node))
        self.step = np.zeros((self.inner, 257), np.int32)
        self.match = np.full(len(node), -1, np.int32)  # the longest token that begins the node's string
        for string, n in sorted(node.items(), key=lambda x: len(x[0])):
            if string:
                parent = node[string[:-1]]
                self.step[parent, string[-1]] = n
                self.match[n] = self.ids.get(string, self.match[parent])
                if string in self.ids:
                    self.shorter[self.ids[string]] = self.match[parent]

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        self.closed.setdefault((u, v), rank)
        if self.born[w] < 0:
            self.born[w], self.left[w], self.right[w] = rank, u, v

    def allows(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whether arc ``v`` is open in the state behind ``u``, for many pairs."""
        pairs = (u.astype(np.int64) << 32) | (v.astype(np.int64) << 1)
        slots = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        found = self.known.take(slots)
        new = np.flatnonzero(found & ~1 != pairs)
        if len(new):
            pair, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = pair | [self._find_transition(x >> 32, (x & 0xFFFFFFFF) >> 1) for x in pair.tolist()]
            self.known[slots[new][first]] = answers
            found[new] = answers[back]
        return (found & 1).astype(bool)

    def _find_transition(self, u: int, v: int) -> bool:
        closed, born, until = self.closed, self.born, len(self.labels)
        while closed.get((u, v), until) >= until:
            if born[u] > born[v]:       # behind u lies a copy of the state behind its right part
                until, u = born[u], self.right[u]
            elif born[v] >= 0:          # v opened where its left part was open; equal merges go left to right
                until, v = born[v] + 1, self.left[v]
            else:
                return True
        return False

    def _longest(self, data: np.ndarray) -> np.ndarray:
        """The longest token from each position on; 256 in ``data`` ends a word."""
        node = self.step[0].take(data)
        at = np.flatnonzero((node > 0) & (node < self.inner))
        depth = 0
        while len(at):
            depth += 1
            following = self.step.ravel().take(node[at] * 257 + data[at + depth])
            at, following = at[following > 0], following[following > 0]
            node[at] = following
            at = at[following < self.inner]
        return self.match.take(node)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-split words one after another, and how many each has.

        All words advance together, each along its one accepted path: the longest
        arc first, then shorter ones. Where none is open the last arc is undone."""
        sizes = np.array(list(map(len, words)), np.int64)
        begin = np.cumsum(sizes + 1) - sizes - 1
        data = np.full(int((sizes + 1).sum()), 256, np.int64)
        data[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(words)), sizes)] = np.frombuffer(b"".join(words), np.uint8)
        longest = self._longest(data)
        chosen = np.full(len(data) + 1, -1, np.int32)  # the arc taken from a position; the last entry stays -1
        before = np.full(len(data), -1)                # where the arc before it was taken
        dead = np.zeros(len(data), bool)               # positions from which no path goes on
        at = begin.copy()
        arc, last = longest[at], np.full(len(words), -1)
        while len(at):
            ends = at + self.length.take(arc)
            ok = ~dead.take(ends)
            check = np.flatnonzero(ok & (last >= 0))
            ok[check] = self.allows(chosen.take(last[check]), arc[check])
            here = at[ok]
            chosen[here], before[here] = arc[ok], last[ok]
            shorter = self.shorter.take(arc)
            stuck = np.flatnonzero(~ok & (shorter < 0))
            arc = np.where(ok, longest.take(ends), shorter)
            last, at = np.where(ok, at, last), np.where(ok, ends, at)
            if len(stuck):
                dead[at[stuck]] = True
                at[stuck] = undone = last[stuck]
                arc[stuck], last[stuck] = chosen[undone], before[undone]
                chosen[undone] = -1
            on = data.take(at) != 256
            at, arc, last = at[on], arc[on], last[on]
        chosen = chosen[:-1]
        taken = chosen >= 0
        return chosen[taken], np.add.reduceat(taken, begin) if len(words) else np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that each stand behind a blank."""
        self.held += sum(map(len, words))
        pieces = [p.encode("utf-8", "replace") for p in PRE_SPLIT.findall("".join([" " + w for w in words]))]
        ids, counts = self.encode_words(pieces)
        ends = np.cumsum(counts)
        firsts = [k for k, p in enumerate(pieces) if p[0] == 32]
        cuts = (ends - counts)[firsts].tolist() + [len(ids)]
        packed = ids.tobytes()
        self.words.update(zip(words, [packed[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; strings of special tokens in them become those.

        Texts are split at single blanks first, so that most words are found among
        those remembered. The rest, and texts with longer white space around a
        blank, are split by the tokenizer's own pattern."""
        split: list[tuple[int, int | str, list[str]]] = []  # text, special id or first word, further words
        for n, text in enumerate(texts):
            for k, part in enumerate(self._split_special.split(text) if self._split_special else [text]):
                if k % 2:
                    split.append((n, self.special[part], []))
                elif part:
                    first, *rest = part.split(" ")
                    split.append((n, first, rest))
        needed = set().union(*(rest for _, _, rest in split))
        new = needed.difference(self.words)
        beside_space = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        if self.held + sum(map(len, new)) > REMEMBERED:
            self.words.clear()
            self.held, new = 0, needed
        new = list(new - beside_space)
        if new:
            self._learn(new)
        plain: list[list[str]] = []
        other: list[bytes] = []
        parts: list[tuple[int, str | int, int, int]] = []  # text, kind or special id, from, to
        for n, first, rest in split:
            if isinstance(first, int):
                parts.append((n, first, 0, 0))
                continue
            if rest and (first[-1:].isspace() or beside_space and not beside_space.isdisjoint(rest)):
                first, rest = " ".join([first, *rest]), []
            begin = len(other)
            other += [p.encode("utf-8", "replace") for p in PRE_SPLIT.findall(first)]
            parts.append((n, "plain", begin, len(other)))
            plain.append(rest)
        ids, counts = self.encode_words(other)
        ends = [0, *np.cumsum(counts).tolist()]
        out: list[list[bytes]] = [[] for _ in texts]
        rests = iter(plain)
        for n, kind, begin, end in parts:
            if kind == "plain":
                out[n].append(ids[ends[begin]:ends[end]].tobytes())
                out[n] += map(self.words.__getitem__, next(rests))
            else:
                out[n].append(np.int32(kind).tobytes())
        return [np.frombuffer(b"".join(x), np.int32) for x in out]


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file; its folder defaults to TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_COMPILED: dict[int, TokenAutomaton] = {}


def compiled(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's text, compiled once per process."""
    key = hash(definition)
    if key not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[key] = TokenAutomaton(definition)
    return _COMPILED[key]


def row_blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows, from and to, whose ``sizes`` add up to about ``limit``; a larger
    row goes alone."""
    block = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def encoded_blocks(automaton: TokenAutomaton, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Token ids of a column's texts, null as empty, as (first row, ids of each)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for a, b in row_blocks(sizes, BLOCK_BYTES):
        yield a, automaton.encode([t or "" for t in texts.slice(a, b - a).to_pylist()])


def encode_texts(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and ``ids``, the token ids of its whole text (none for a
    null or empty text). ``definition`` is the text of a tokenizer file."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_type = dict(docs.select(doc_id).dtypes)[doc_id]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        for batch in batches:
            for first, ids in encoded_blocks(automaton, batch.column(1)):
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(ids)), pa.ListArray.from_arrays(offsets, np.concatenate(ids))],
                    [doc_id, "ids"])

    return docs.select(doc_id, text).mapInArrow(encode, f"`{doc_id}` {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """All columns but ``ids``, and ``text``: what the ids spell ('' for none or null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(arc_labels(json.loads(definition)))
    kept = [c for c in encoded.columns if c not in (ids, text)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = shared.value
        for batch in batches:
            sizes = batch.column(len(kept)).value_lengths().fill_null(0).to_numpy()
            for first, end in row_blocks(sizes, BLOCK_BYTES):
                part = batch.slice(first, end - first)
                values, ends = part.column(len(kept)).flatten().to_numpy(), np.cumsum(sizes[first:end])
                texts = [b"".join(map(labels.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, text])

    source = encoded.select(*kept, ids)
    schema = source.schema[:-1].add(text, "string")
    return source.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of
    its ids (decimal, joined by commas) and of the decoded text."""
    definition = tokenizer_file()
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition)
    described = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                               F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids")
    return (decode_ids(described, definition)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
