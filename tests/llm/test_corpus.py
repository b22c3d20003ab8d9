"""Steps of the corpus pipeline on small invented documents."""

import corpus_pipeline
from ledgerflow.llm import near_duplicates, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n=60):
    return " ".join(f"{name}{k}" for k in range(n))


def test_one_row_stays_for_each_id_and_text(spark):
    shared = words("s")
    texts = [(1, f"{shared} {words('a')}"), (1, f"{shared} {words('a')}"), (1, words("b")), (2, None), (2, None),
             (3, f"{words('c')} {shared}")]
    docs = spark.createDataFrame([(i, t, "en", f"from {i}", 0) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted({(i, t or "") for i, t in texts})
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert sorted((r.doc_id, r.text, r.source) for r in cut) == sorted([
        (1, f"{shared} {words('a')}", "from 1"), (1, words("b"), "from 1"), (2, "", "from 2"),
        (3, f"{words('c')} ", "from 3")])


def test_mixed_and_unlabelled_documents_stay(spark):
    parts = {"de": "der Hund und die Katze schlafen nicht ", "en": "the dog with this white house ",
             "el": "και το σπίτι είναι μεγάλο "}
    rows = [(i, text * 20, lang, "web", 0) for i, (lang, text) in enumerate(parts.items())]
    rows += [(3, "".join(text * 5 for text in parts.values()), None, "web", 0), (4, "12 !", None, "web", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found.keys() == {0, 1, 2, 3} and [found[i] for i in range(3)] == [*parts]
    unlabelled = docs.withColumn("lang", docs.lang.substr(1, 0)).replace("", None, "lang")
    assert sorted(corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()) == sorted(unlabelled.collect())


def test_documents_without_an_id_stay(spark):
    texts = [(None, words("a")), (None, words("a")), (None, words("b")), (1, words("b")), (2, words("c"))]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, words("a")), (1, words("b")), (2, words("c"))}
    assert near_duplicates.near_duplicate_groups(docs).where("doc_id is null and component_id is null").count() == 3
    assert substrings.remove_passages(docs).where("doc_id is null and n_removed = 0").count() == 3
