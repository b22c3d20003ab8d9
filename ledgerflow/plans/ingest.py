"""Both topics ingested into lasting tables, and a check that nothing was lost."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans import cards, reviews
from ledgerflow.session import is_file, new_run_path
from ledgerflow.sources.topics import read_topic, read_topic_stream, table_path
from ledgerflow.streaming.jobs import ingest_into

TOPICS = {"transactions": cards.TOPIC_TABLE, "reviews": reviews.TOPIC_TABLE}
SPOOL_FILES = 4
SPOOL_FILE_BYTES = 64 << 20
ENVELOPE_BYTES = 40  # a message's place, time and topic, besides its payload


def ingest_audit(source: DataFrame, table: DataFrame) -> DataFrame:
    """Per topic and partition of the source: its offsets and messages, how many of
    them the table lacks, and how many it holds more than once."""
    place = ["partition", "offset"]
    both = (source.select(*place, "topic", F.lit(0).alias("stored"))
            .unionByName(table.select(*place, F.lit(None).cast("string").alias("topic"), F.lit(1).alias("stored"))))
    messages = (both.groupBy(*place).agg(F.max("topic").alias("topic"), F.sum("stored").alias("stored"))
                .where("topic is not null"))
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("stored") == 0).alias("n_lost"), F.count_if(F.col("stored") > 1).alias("n_repeated"))


def spool_topic(source: DataFrame, folder: str, files: int = SPOOL_FILES,
                file_bytes: int = SPOOL_FILE_BYTES) -> None:
    """Lay out a bounded topic as files in order of time, which a stream can take one by
    one: ``files`` of them, or more if one would hold over about ``file_bytes`` of messages,
    as one task writes each. Called again, it adds only the messages that ``folder`` lacks."""
    spark = source.sparkSession
    held = F.coalesce(F.octet_length("value"), F.lit(0)) + ENVELOPE_BYTES
    files = max(files, ceil((source.agg(F.sum(held)).first()[0] or 0) / file_bytes))
    if is_file(spark, folder) is not None:
        place = ["partition", "offset"]
        source = source.join(read_topic(spark, folder).select(place), place, "left_anti")
    source.repartitionByRange(files, "timestamp", "partition", "offset").write.mode("append").parquet(folder)


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it has committed a micro-batch or found nothing to do."""
    while query.lastProgress is None and not query.awaitTermination(0.1):
        pass
    query.stop()


def topic_ingest_audit(spark: SparkSession, tables_dir: str, lasting_dir: str | None = None) -> DataFrame:
    """Ingest both topics into tables below ``lasting_dir`` (a new folder by default),
    stop each job after its first micro-batch and resume it from its checkpoint, then
    compare the tables with the topics."""
    folder = lasting_dir or new_run_path(spark, "topic_ingest")
    found = []
    for kind, name in TOPICS.items():
        source, own = read_topic(spark, table_path(tables_dir, name)), f"{folder}/{kind}"
        spool_topic(source, f"{own}/spool")
        first = read_topic_stream(spark, f"{own}/spool", max_files_per_trigger=1)
        stop_after_batch(ingest_into(first, kind, f"{own}/table", f"{own}/checkpoint", every="1 day"))
        rest = read_topic_stream(spark, f"{own}/spool")
        ingest_into(rest, kind, f"{own}/table", f"{own}/checkpoint").awaitTermination()
        found.append(ingest_audit(source, spark.read.parquet(f"{own}/table")))
    return found[0].unionByName(found[1])
