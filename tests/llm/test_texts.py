"""Text operators against plain Python versions, on small invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import language, lines, near_duplicates, packing, quality, substrings, tokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed=4, n=60):
    """Made-up texts with copies, shared passages, nulls, empty and long ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    words = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage = " ".join(words(30))
    texts = [None, "", " \n ", "one", "one", passage * 40]
    while len(texts) < n:
        text = "\n".join(" ".join(words(rng.randint(1, 14))) for _ in range(rng.randint(1, 12)))
        kind = rng.random()
        if kind < 0.2:
            text = f"{text} {passage}\n{text[:40]}"
        elif kind < 0.5 and texts[-1]:
            copy = texts[-1].split(" ")
            copy[rng.randrange(len(copy))] = "changed"
            text = " ".join(copy)
        texts.append(text)
    return [(i, t, "extra", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string, id string, part long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_passages_match_a_scan_of_all_windows(docs, empty, monkeypatch):
    seen, expected = set(), {}
    for i, text, *_ in corpus():
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    for limit in (300_000, 1):  # one index per shard, then windows joined by content
        monkeypatch.setattr(substrings, "SHARD_WORDS", limit)
        found = substrings.remove_passages(docs, joined=True).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert substrings.remove_passages(empty).count() == 0


def test_passages_are_cut_with_the_blank_behind(spark):
    run = " ".join(f"w{k}" for k in range(20))
    rows = spark.createDataFrame([(1, run), (2, f"a\n{run}\n b ")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in substrings.remove_passages(rows).collect()} == {1: run, 2: "a\n b "}


def lines_by_all_runs(rows):
    """id: (text left, lines, lines removed), from a scan of runs of every length."""
    split = {i: (t or "").split("\n") for i, t, *_ in rows}
    full = {i: [k for k, x in enumerate(own) if x.strip(" ")] for i, own in split.items()}
    gone = {i: set() for i in split}
    for size in range(1, max(map(len, full.values())) + 1):
        seen = set()
        for i, own in split.items():
            for p in range(len(full[i]) - size + 1):
                at = full[i][p:p + size]
                run = tuple(own[k] for k in at)
                if sum(len(x.strip(" ")) for x in run) >= 50:
                    if run in seen:
                        gone[i].update(at)
                    seen.add(run)
    return {i: (None if text is None else "\n".join(x for k, x in enumerate(split[i]) if k not in gone[i]),
                len(full[i]), len(gone[i])) for i, text, *_ in rows}


def test_repeated_lines_match_a_scan_of_all_runs(docs, empty):
    found = lines.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found} == lines_by_all_runs(corpus())
    assert all((r.id, r.part) == ("extra", r.doc_id) for r in found)
    assert lines.remove_repeated_lines(empty).count() == 0


def test_repeated_runs_of_any_length_go_whole(spark):
    a, b, c, d, e, f = "a" * 20, "b" * 20, "c" * 20, "d" * 10, "e" * 10, "f" * 60
    rng = random.Random(2)
    parts = [[a, b], [b, c], [a, b, c], ["one", a, b, c], [d, e, f], ["two", d, "", e, f, d], [a, "x", b, c], [a, b, c, a, b, c, a]]
    parts += [[rng.choice("pqr") * rng.choice([9, 20, 30]) for _ in range(rng.randint(1, 9))] for _ in range(80)]
    rows = [(i, "\n".join(x)) for i, x in enumerate(parts)]
    expected = lines_by_all_runs(rows)
    assert (expected[3][0], expected[5][0]) == ("one", f"two\n\n{d}")
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found} == expected


def groups_by_all_pairs(rows):
    """id: (shingles, smallest linked id), from a comparison of all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, empty, monkeypatch):
    expected = groups_by_all_pairs(corpus())
    for chunk in (512, 3):  # clusters in one piece, then cut into chunks
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        found = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_no_task_compares_a_large_cluster_whole(spark, monkeypatch):
    rng = random.Random(5)
    page = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(120):  # made-up pages with one template; every sixth is a near copy of an earlier one
        own = [f"x{rng.random()}" for _ in range(30)]
        rows.append((i, " ".join(page + own) if i % 6 or not i else rows[rng.randrange(i)][1] + f" {i}"))
    group_texts = near_duplicates.group_texts

    def bounded(sets, share):
        assert len(sets) <= 60
        return group_texts(sets, share)

    monkeypatch.setattr(near_duplicates, "CHUNK", 10)
    monkeypatch.setattr(near_duplicates, "group_texts", bounded)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows)


@pytest.fixture(scope="module")
def definition():
    return tokens.tokenizer_file()


def test_tokens_equal_the_tokenizer_library(spark, definition):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_str(definition)
    rng = random.Random(3)
    texts = ["", " ", "  a  b", "a \n b\n\n c", "don't 's", "<|endoftext|> x<|endoftext|>", "日本語 ñandú ½ x² 😀", "a" * 3000]
    texts += ["".join(rng.choices(" \n\t'aabetho1²é日", k=40)) for _ in range(500)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = tokens.decode_ids(tokens.encode_texts(rows, definition).selectExpr("*", "ids as kept"), definition).collect()
    assert {r.doc_id: (r.kept, r.decoded) for r in found} == {
        -1: ([], ""), **{i: (reference.encode(t, add_special_tokens=False).ids, t) for i, t in enumerate(texts)}}


def test_packing_places_every_token_once(docs, empty, definition):
    pieces = packing.pack_documents(docs, definition, window=64).collect()
    encode = tokens.TokenAutomaton(definition).encode
    joined = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(joined.get(p.doc_id, b"")) == 4 * p.start and len(p.ids) == 4 * p.length
        joined[p.doc_id] = joined.get(p.doc_id, b"") + p.ids
    for i, text, *_ in corpus():
        assert np.frombuffer(joined[i], "<u4").tolist() == [*encode([text or ""])[0].tolist(), 1]
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
    assert packing.pack_documents(empty, definition).count() == 0


def test_labels_follow_the_best_path():
    import itertools
    rng = np.random.default_rng(1)
    for _ in range(20):
        bounds = np.concatenate([[0], np.cumsum(rng.integers(0, 8, 4))])
        scores = rng.normal(size=(bounds[-1], 3)).astype(np.float32)
        labels = language.label_words(scores, bounds, 1.0, chunk=3)
        for a, b in zip(bounds, bounds[1:]):
            value = lambda path: sum(scores[a + k, x] for k, x in enumerate(path)) - sum(x != y for x, y in zip(path, path[1:]))
            assert abs(max(map(value, itertools.product(range(3), repeat=b - a))) - value(labels[a:b])) < 1e-4


def test_labels_of_many_languages():
    spoken = np.repeat(np.arange(150), 3)
    scores = np.where(np.arange(150) == spoken[:, None], 9, 0).astype(np.float32)
    assert language.label_words(scores, np.array([0, 200, 450]), 1.0).tolist() == spoken.tolist()


def test_language_and_quality_on_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in quality.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([labels[r.doc_id] == r.predicted for r in scored]) > 0.95


def test_language_of_texts_without_letters(spark):
    rows = spark.createDataFrame([(1, "der und die", "de"), (2, "the of and", "en"), (3, "12 !", None), (4, None, None),
                                  (5, "3 × 4", None), (6, "٣٤ ؟", None), (7, "。。", None)],
                                 "doc_id long, text string, lang string")
    found = language.identify_language(rows, language.train_language_model(rows)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "de", 2: "en", **{k: "und" for k in range(3, 8)}}


def test_models_without_any_document(spark, empty):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = quality.train_quality_model(empty, labels)
    assert [r.score for r in quality.score_quality(rows, model).collect()] == [0.5, 0.5]
    assert quality.score_quality(empty, model).count() == 0
    assert language.identify_language(empty, language.train_language_model(empty.selectExpr("*", "id lang"))).count() == 0


def test_score_counts_every_pair_of_features():
    rng = np.random.default_rng(2)
    size = quality.WORD_SLOTS + len(quality.STATISTICS)
    few = rng.choice(size, 12, replace=False)
    x = np.zeros((3, size), np.float32)
    x[:, few] = rng.normal(size=(3, 12))
    zeros, factors = np.zeros(len(quality.STATISTICS), np.float32), rng.normal(0, 0.3, (size, 4)).astype(np.float32)
    model = quality.QualityModel(zeros, zeros + 1, 0.2, rng.normal(size=size).astype(np.float32), factors)
    for row, score in zip(x, model.score(x)):
        pairs = sum(row[i] * row[j] * factors[i] @ factors[j] for k, i in enumerate(few) for j in few[:k])
        assert abs(score - 1 / (1 + np.exp(-(0.2 + row @ model.linear + pairs)))) < 1e-4
