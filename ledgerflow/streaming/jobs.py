"""Streaming pipelines. Each builder takes a streaming DataFrame of envelopes
and returns the streaming result; :func:`start` attaches a sink, a checkpoint
and a trigger. The transforms are the batch ones, so batch and stream agree
whenever nothing arrives late.

Shuffle width of a stateful query is fixed once its checkpoint exists, so set
``spark.sql.shuffle.partitions`` before the first start."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.models.sentiment import score_texts
from ledgerflow.operators.messages import parse_reviews, parse_transactions
from ledgerflow.operators.travel import (DEFAULT_MAX_SPEED_KMH, DEFAULT_SPAN_SECONDS,
                                         impossible_travel)
from ledgerflow.session import new_run_path
from ledgerflow.operators.windows import (EXCLUDED_CATEGORIES, SLIDE_SECONDS, WINDOW_SECONDS,
                                          sliding_window_totals)

SALES_WATERMARK = "1 minute"
JOIN_WATERMARK = "7 minutes"


def ingest_stream(envelopes: DataFrame, kind: str = "transactions") -> DataFrame:
    """Parsed messages with partition, offset and broker timestamp."""
    if kind == "transactions":
        return parse_transactions(envelopes)
    if kind == "reviews":
        return parse_reviews(envelopes)
    raise ValueError(f"unknown message kind: {kind}")


def sales_stream(envelopes: DataFrame, watermark: str = SALES_WATERMARK,
                 exclude: tuple[str, ...] = EXCLUDED_CATEGORIES) -> DataFrame:
    """Running sliding-window totals per category. Excluded categories are
    dropped before the watermark, so they never advance event time; rows for
    windows already closed by the watermark are dropped. Run in update mode."""
    return sliding_window_totals(parse_transactions(envelopes), WINDOW_SECONDS, SLIDE_SECONDS,
                                 exclude, watermark=watermark)


def impossible_travel_stream(envelopes: DataFrame, max_speed_kmh: float = DEFAULT_MAX_SPEED_KMH,
                             watermark: str = JOIN_WATERMARK,
                             span_seconds: int = DEFAULT_SPAN_SECONDS,
                             method: str = "haversine", busy: Sequence[str] = ()) -> DataFrame:
    """Alerts from a stream-stream self-join. Both sides carry a watermark, and
    with the join's time bound that lets Spark evict old join state.

    The work and state of cards in ``busy`` (see :func:`busy_cards`) are spread over
    several tasks. Keep that list for as long as the checkpoint lasts."""
    tx = parse_transactions(envelopes)
    left = tx.withWatermark("eventTime", watermark)
    right = tx.withWatermark("eventTime", watermark)
    return impossible_travel(left, max_speed_kmh, span_seconds, right=right, method=method, busy=busy)


def review_sentiment_stream(envelopes: DataFrame, model: PipelineModel) -> DataFrame:
    """Each review with its score (``nota``); the model is loaded once by the
    caller and applied per micro-batch on the executors."""
    reviews = parse_reviews(envelopes, keep=[])
    return score_texts(model, reviews, "opiniao").select("cliente", "produto", "opiniao", "nota")


#: Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: For state that no later run needs: its rows are neither counted, which costs a read for
#: each write, nor evicted in a last micro-batch without data.
STATE_FOR_ONE_RUN = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
                     "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """A query copies the session's settings when it starts; they are put back then."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(result: DataFrame, *, checkpoint: str,
          sink: str | Callable[[DataFrame, int], None] = "console",
          path: str | None = None, output_mode: str = "append",
          available_now: bool = False, processing_time: str | None = None,
          truncate: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start ``result`` with a checkpoint, so a restart resumes offsets and
    state. ``sink`` is ``"console"``, a file format such as ``"parquet"``
    (exactly-once, append only; needs ``path``), ``"memory"`` or a
    ``foreachBatch`` function. ``available_now`` processes what is there and stops."""
    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("truncate", str(truncate).lower())
    else:
        writer = writer.format(sink)
        if path:
            writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _settings(result.sparkSession, STATE_ON_DISK):
        return writer.start()


def ingest_into(envelopes: DataFrame, kind: str, table: str, checkpoint: str,
                every: str | None = None) -> StreamingQuery:
    """Append parsed messages to a lasting parquet table: what is there now, or one
    micro-batch ``every`` so often. Started again with the same table and checkpoint it
    goes on where it was stopped, each message written once."""
    return start(ingest_stream(envelopes, kind), checkpoint=checkpoint, sink="parquet", path=table,
                 available_now=every is None, processing_time=every)


def drain_to_parquet(spark: SparkSession, result: DataFrame, name: str, waits: bool = True) -> DataFrame:
    """Run an append-mode streaming result into an exactly-once parquet sink
    under a fresh folder of the shared directory until the source is drained,
    then read back what the sink committed. ``waits`` says whether rows may wait for
    the watermark, as window totals and outer joins do; an inner join's never do, and
    without them the run need not clear its state."""
    run = new_run_path(spark, name)
    with _settings(spark, {} if waits else STATE_FOR_ONE_RUN):
        query = start(result, checkpoint=f"{run}/checkpoint", sink="parquet", path=f"{run}/table",
                      available_now=True, output_mode="append")
    query.awaitTermination()
    return spark.read.schema(result.schema).parquet(f"{run}/table")
