"""Topic envelopes (key, value, topic, partition, offset, timestamp,
timestampType) from a message broker or from files holding the same columns.

Everything downstream of the envelope is shared, so a job written against a
file-backed topic runs unchanged against the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ENVELOPE_SCHEMA
from ledgerflow.session import is_file


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Reader options to subscribe to one topic on a broker."""
    if not bootstrap_servers or not topic:
        raise ValueError("both bootstrap servers and topic are required")
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed topic as a bounded table of envelopes."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *,
                      kafka: dict[str, str] | None = None,
                      max_files_per_trigger: int | None = None,
                      single_file: bool | None = None) -> DataFrame:
    """Envelopes as a stream, from the broker (``kafka`` options) or from a
    folder of parquet envelope files.

    The file stream source only watches folders, so a single file is streamed
    by watching its folder with a file-name filter. ``single_file`` says which
    case ``path`` is; when omitted the storage is asked."""
    if kafka is not None:
        return spark.readStream.format("kafka").options(**kafka).load()
    if path is None:
        raise ValueError("give a path or kafka options")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file is None:
        single_file = bool(is_file(spark, path))
    if single_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
