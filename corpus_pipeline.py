"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before
kept, as (doc_id, text, lang, source, n_chars), and returns such rows again; the
last returns sequence pieces. ``run`` writes every step's rows to the shared folder
and reads them back, so a lost executor never repeats earlier steps.

Documents without text pass through the steps that compare texts. Rows without a
doc_id are compared like all others, as if their ids were the largest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language import identify_language, train_language_model
from ledgerflow.llm.lines import remove_repeated_lines
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.substrings import remove_passages
from ledgerflow.llm.tokens import tokenizer_file
from ledgerflow.session import new_run_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(rows: DataFrame) -> DataFrame:
    """The documents' columns, with ``n_chars`` as the text is now."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def _numbered(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text, with ``row``: a number of its own that
    rises with doc_id. Ids that are all different are those numbers themselves."""
    docs = docs.select(COLUMNS)
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    path = new_run_path(docs.sparkSession, "numbered")
    (docs.withColumn("version", F.md5("text")).dropDuplicates(["doc_id", "version"])
     .orderBy(F.col("doc_id").asc_nulls_last(), "version").drop("version")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of most words, however mixed the text is; texts
    without letters go. If no language can be learned, all stay as they are."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.select(COLUMNS)
    rows = docs.select(F.struct(*COLUMNS).alias("row"), "text")
    found = identify_language(rows, model, doc_id="row").where("lang_pred != 'und'")
    return found.select("row.doc_id", "row.text", F.col("lang_pred").alias("lang"), "row.source", "row.n_chars")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents made of nothing else go."""
    return _documents(remove_repeated_lines(docs.select(COLUMNS)).where("n_removed = 0 or n_removed < n_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates (five-word shingles, 80 percent) the
    document with the smallest id stays; of rows equal in id and text, one."""
    rows = _numbered(docs)
    first = near_duplicate_groups(rows, share=80, width=5, doc_id="row").where("component_id = row").select("row")
    return rows.join(first.hint("merge"), "row", "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that occurred before; documents made of nothing
    else go."""
    rows = _numbered(docs)
    cut = remove_passages(rows, window=50, doc_id="row").where("n_removed = 0 or n_removed < n_words")
    return _documents(rows.select("row", "doc_id", "lang", "source").join(cut.hint("merge"), "row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to the documents table and return the packed pieces."""
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        path = new_run_path(spark, name.replace(" ", "_"))
        step(spark, rows, tables_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
