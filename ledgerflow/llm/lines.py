"""Removing repeated runs of lines, with DataFrame operations only.

Lines are named by their hashes, and lines that occur once are dropped. Each of the
others begins a suffix of its document. Prefix doubling names the first 1, 2, 4, ...
lines of every suffix, each name from two of half the length, and two such names that
overlap name a run of any length. Suffixes that agree in so many lines that these hold
enough characters lie side by side in a suffix array, as one interval of common
prefixes; equal names find the same intervals without sorting. The same is done from
each line backward, for the last lines of a run. What both cover is every repeated run
that holds enough characters, whole, whatever its length; its first copy stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_run_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _repeated(runs: DataFrame) -> DataFrame:
    """Runs whose name occurs more than once, with the place of the first."""
    names = runs.groupBy("name").agg(F.min(F.struct("doc", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    return runs.join(names.where("n > 1").drop("n"), "name")


def _document(doc_id: str, text: str) -> Column:
    """Rows that agree in id and text are one document."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 50) -> DataFrame:
    """(doc, places): the lines, counted from 0, that repeat earlier ones.

    Blank lines are skipped. A line is a repeat if it lies in a run of following
    lines, however many, that hold at least ``min_chars`` characters together and also
    start earlier: in a document with a smaller id, or further up in the same."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(line).alias("name"), F.length(F.trim(line)).alias("chars")))
    runs = (docs.where(F.col(text).isNotNull())
            .select(_document(doc_id, text).alias("doc"), F.posexplode(F.filter(lines, lambda x: x["chars"] > 0)))
            .select("doc", F.col("pos").alias("place"), "col.*"))
    runs = _written(_repeated(_written(runs, "lines")), "line_runs")
    # Characters up to each line's end; a gap between lines counts as more than a run may span.
    in_order = Window.partitionBy("doc").orderBy("place")
    gap = F.when(F.col("place") - F.lag("place").over(in_order) > 1, min_chars).otherwise(0)
    placed = (runs.select("doc", "place", "name", F.col("chars").cast("long").alias("chars"), gap.alias("gap"))
              .withColumn("end", F.sum(F.col("chars") + F.col("gap")).over(in_order))
              .withColumn("begin", F.col("end") - F.col("chars")))
    levels = range(min_chars.bit_length())  # a run with just enough characters has no more lines than characters
    placed = placed.withColumns({"first0": F.col("name"), "last0": F.col("name")})
    for k in levels[1:]:
        half = 1 << k - 1
        placed = placed.withColumns({
            f"first{k}": F.xxhash64(f"first{k - 1}", F.lead(f"first{k - 1}", half).over(in_order)),
            f"last{k}": F.xxhash64(F.lag(f"last{k - 1}", half).over(in_order), f"last{k - 1}")})
    placed = placed.select("doc", "place", "chars", "begin", "end", F.array(*(f"first{k}" for k in levels)).alias("first"),
                           F.array(*(f"last{k}" for k in levels)).alias("last"))
    onward = Window.partitionBy("doc").orderBy("begin").rangeBetween(0, min_chars - 1)
    backward = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_chars, 0)
    shortest = [F.struct(F.first("place").over(w).alias("place"), F.count(F.lit(1)).over(w).alias("size"),
                         F.sum("chars").over(w).alias("chars"), F.first("first").over(w).alias("first"),
                         F.last("last").over(w).alias("last")) for w in (onward, backward)]
    level = F.floor(F.log2("size")).cast("int")
    enough = (placed.select("doc", F.array(*shortest).alias("runs")).select("doc", F.inline("runs"))
              .where(F.col("chars") >= min_chars)
              .select("doc", "place", "size", F.xxhash64("size", F.get("first", level), F.get("last", level)).alias("name"))
              .distinct())
    later = _repeated(_written(enough, "runs")).where(F.col("first") != F.struct("doc", "place"))
    covered = later.select("doc", F.explode(F.sequence("place", (F.col("place") + F.col("size") - 1).cast("int"))).alias("place"))
    return covered.groupBy("doc").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_chars: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs (see :func:`repeated_lines`)
    cut out of ``text``, and two more columns, which replace any of these names:
    ``n_lines``, the number of lines that are not blank, and ``n_removed``. A null text stays null; texts without repeats
    stay as they are, and all rows stay."""
    found = repeated_lines(docs, doc_id, text, min_chars)
    keyed = docs.select(_document(doc_id, text).alias("_doc"), *(F.col(f"`{c}`") for c in docs.columns))
    joined = keyed.join(found.select(F.col("doc").alias("_doc"), F.col("places").alias("_places")), "_doc", "left")
    lines = F.split(text, "\n")
    is_blank = lambda line: F.length(F.trim(line)) == 0
    full = F.filter(F.transform(lines, lambda line, at: F.when(~is_blank(line), at)), lambda at: at.isNotNull())
    gone = F.transform("_places", lambda place: F.get(full, place))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    shorter = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    return joined.select(
        *(F.when(F.col("_places").isNull(), F.col(text)).otherwise(shorter).alias(text) if c == text else F.col(f"`{c}`")
          for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size(F.filter(lines, lambda x: ~is_blank(x))), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated line runs: its lines, those removed, and a
    digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed",
                                              F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
