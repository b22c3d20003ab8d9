"""Winnowing against a plain scan of all windows, on made-up texts."""

import random

from pyspark.sql import functions as F

from ledgerflow.llm.fingerprints import as_text, fingerprint_documents, hashes, likeness, positions, winnow


def made_up(n):
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "one two", "a b " * 60, "日本語のテキスト", " x  y\nz"]
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 60))) for _ in range(n)]
    return list(enumerate(texts))


def test_each_window_keeps_its_rightmost_smallest_gram(spark):
    docs = spark.createDataFrame(made_up(80), "doc_id long, text string")
    grams, chosen = winnow("text", 3, 1), winnow("text", 3, 5)
    rows = docs.select(hashes(grams).alias("all"), positions(grams).alias("at"), hashes(chosen).alias("hashes"),
                       positions(chosen).alias("positions")).collect()
    for r in rows:
        assert r.at == [*range(len(r.all))]
        expected = []
        for begin in range(max(1, len(r.all) - 4) if r.all else 0):
            window = range(begin, min(begin + 5, len(r.all)))
            best = min(window, key=lambda k: (r.all[k], -k))
            if best not in expected:
                expected.append(best)
        assert r.positions == expected and r.hashes == [r.all[k] for k in expected]
    assert [len(r.all) for r in rows[:8]] == [0, 0, 0, 1, 1, 118, 6, 1]


def test_texts_that_share_a_long_run_share_a_gram(spark):
    rng = random.Random(1)
    run = [f"w{k}" for k in range(12)]
    pairs = [tuple(" ".join([*(f"{side}{rng.random()}" for _ in range(rng.randint(0, 30))), *run,
                             *(f"{side}{rng.random()}" for _ in range(rng.randint(0, 30)))]) for side in "ab") for _ in range(60)]
    found = spark.createDataFrame(pairs, "a string, b string").select(likeness(hashes(winnow("a")), hashes(winnow("b"))).alias("x"))
    assert all(r.x > 0 for r in found.collect())


def test_likeness_and_clashing_columns(spark):
    docs = spark.createDataFrame([(*x, "own") for x in made_up(0)], "doc_id long, text string, hashes string")
    found = fingerprint_documents(docs)
    assert found.columns == ["doc_id", "text", "hashes", "positions"] and found.count() == 8
    assert fingerprint_documents(docs.where("doc_id < 0")).count() == 0
    both = found.select(likeness("hashes", "hashes").alias("same"), likeness("hashes", F.array(F.lit(1))).alias("other"))
    assert {tuple(r) for r in both.collect()} == {(1.0, 0.0)}
    texts = [r.x for r in found.select(as_text("hashes").alias("x"), "hashes").collect()]
    assert texts[:3] == ["", "", ""] and len(texts[3]) == 8
