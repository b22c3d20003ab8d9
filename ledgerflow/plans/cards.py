"""Card transaction topic: ingest, validation, impossible travel and
category sales.

Queries whose job is a stream (ingest, sales totals kept by upsert, travel
alerts) run that streaming job over the topic with an ``availableNow``
trigger and a fresh checkpoint in the shared folder, then read back what the
sink holds. The rest are batch reports over the same parsed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.messages import (card_message_status, encode_transactions,
                                           late_arrivals as late_arrival_rows,
                                           parse_transactions)
from ledgerflow.operators.purchases import (blocked_cards, category_pairs, first_purchases, trip_categories,
                                            unusual_amounts)
from ledgerflow.operators.replay import arrival_order_totals, late_window_drops as dropped_pairs
from ledgerflow.operators.travel import (DEFAULT_MAX_SPEED_KMH, alerts_per_card, alerts_per_hour, busy_cards, card_pairs,
                                         compromise_points,
                                         impossible_travel as travel_alerts)
from ledgerflow.operators.upsert import differing_totals
from ledgerflow.operators.windows import daily_totals, hourly_totals, sales_surges, sliding_window_totals
from ledgerflow.schemas import ENVELOPE_SCHEMA, WINDOW_TOTALS_KEY, WINDOW_TOTALS_SCHEMA
from ledgerflow.session import new_run_path
from ledgerflow.sinks.upsert import UpsertLog
from ledgerflow.sources.topics import read_topic, read_topic_stream, table_path
from ledgerflow.streaming.jobs import (drain_to_parquet, impossible_travel_stream, ingest_stream,
                                       sales_stream, start)

TOPIC_TABLE = "card_messages"
TOTALS_TABLE = "total_transactions"


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic, parsed (batch)."""
    return parse_transactions(read_topic(spark, table_path(tables_dir, TOPIC_TABLE)))


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(tables_dir, TOPIC_TABLE))


# ---- ingest and validation ------------------------------------------------

def card_transactions_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic from its start, parse every message and append it to a table."""
    return drain_to_parquet(spark, ingest_stream(_topic_stream(spark, tables_dir), "transactions"),
                         "card_transactions_parsed")


def card_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages set aside for lacking a card number or event time, with the reason."""
    status = card_message_status(read_topic(spark, table_path(tables_dir, TOPIC_TABLE)))
    return status.where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")


def validate_topic(spark: SparkSession, envelopes: DataFrame, good_path: str,
                   quarantine_path: str) -> None:
    """Batch validation: parsed good messages to one table, set-aside
    messages with their reason to another."""
    status = card_message_status(envelopes).cache()
    try:
        (status.where(F.col("reason").isNull()).drop("value_text", "reason")
         .write.mode("overwrite").parquet(good_path))
        (status.where(F.col("reason").isNotNull()).select("partition", "offset", "value_text", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        status.unpersist()


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that reached the broker more than a minute after their event time."""
    return late_arrival_rows(transactions(spark, tables_dir))


def transaction_messages_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed transactions encoded back into producer-format messages."""
    tx = transactions(spark, tables_dir).where(
        F.col("transaction").isNotNull() & F.col("number").isNotNull() & F.col("eventTime").isNotNull())
    return encode_transactions(tx)


def publish_messages(messages: DataFrame, topic: str, kafka_servers: str | None = None,
                     path: str | None = None) -> None:
    """Publish ``value`` with null keys to a broker topic or, when no broker is
    given, as files of a topic that the streaming jobs can read. There a message
    keeps its partition and offset, and its own topic and timestamp if it has them (else
    ``topic`` and now)."""
    if kafka_servers:
        (messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    elif path:
        given = {"key": F.lit(None)}
        absent = {"topic": F.lit(topic), "timestamp": F.current_timestamp(), "timestampType": F.lit(0)}
        absent = {name: value for name, value in absent.items() if name not in messages.columns}
        envelopes = messages.withColumns(given | absent)
        (envelopes.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA])
         .write.mode("append").parquet(path))
    else:
        raise ValueError("give kafka_servers or path")


def first_usable_messages(envelopes: DataFrame) -> DataFrame:
    """Messages with a card number and an event time; of redelivered copies (equal
    bytes) only the one that arrived first."""
    rest = ["timestamp", "partition", "offset", "topic", "timestampType"]
    usable = (parse_transactions(envelopes, ["value", *rest])
              .where(F.col("number").isNotNull() & F.col("eventTime").isNotNull()))
    return usable.groupBy("value").agg(F.min(F.struct(*rest)).alias("m")).select("value", "m.*")


def card_topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the topic again without unusable messages and redelivered copies, and
    return the new topic as a stream reads it."""
    path = f"{new_run_path(spark, 'card_topic_replay')}/topic"
    publish_messages(first_usable_messages(read_topic(spark, table_path(tables_dir, TOPIC_TABLE))),
                     "transactions", path=path)
    return drain_to_parquet(spark, read_topic_stream(spark, path), "card_topic_read")


# ---- impossible travel ------------------------------------------------------

def card_pairs_within_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every same-card purchase pair within five minutes, with distance and speed."""
    return card_pairs(transactions(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str,
                      max_speed_kmh: float = DEFAULT_MAX_SPEED_KMH) -> DataFrame:
    """Run the streaming self-join over the topic and return every alert. A first look
    at the topic finds the cards that are too busy for one task."""
    busy = busy_cards(transactions(spark, tables_dir))
    alerts = impossible_travel_stream(_topic_stream(spark, tables_dir), max_speed_kmh, busy=busy)
    return drain_to_parquet(spark, alerts, "impossible_travel", waits=False)


def impossible_travel_batch(spark: SparkSession, tables_dir: str,
                            max_speed_kmh: float = DEFAULT_MAX_SPEED_KMH) -> DataFrame:
    """The same alerts computed as one batch join."""
    return travel_alerts(transactions(spark, tables_dir), max_speed_kmh)


def impossible_travel_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: alert count, highest speed and first alert time."""
    return alerts_per_card(impossible_travel_batch(spark, tables_dir))


def card_alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and hour: alerts and the different transactions they lead to, as many
    in one hour point to a compromised card."""
    return alerts_per_hour(impossible_travel_batch(spark, tables_dir))


def card_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where cards that later raised alerts had been used before, as likely
    points where their data were stolen."""
    return compromise_points(transactions(spark, tables_dir), impossible_travel_cards(spark, tables_dir))


def impossible_travel_cosines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with distance by the clamped spherical law of cosines."""
    return travel_alerts(transactions(spark, tables_dir), DEFAULT_MAX_SPEED_KMH, method="cosines")


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_purchases(read_topic(spark, table_path(tables_dir, TOPIC_TABLE)))


def card_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each card would have been blocked by its first impossible-travel alert, and
    the later spending that this stops, to judge live blocking."""
    return blocked_cards(_purchases(spark, tables_dir))


def card_unusual_amounts(spark: SparkSession, tables_dir: str, min_before: int = 10, deviations: float = 3.0) -> DataFrame:
    """Purchases far above what the card has spent before, to find misuse that travel
    speed can't show."""
    return unusual_amounts(_purchases(spark, tables_dir), min_before, deviations)


# ---- category sales ---------------------------------------------------------

def category_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories bought on the same shopping trip, and how much more often than by
    chance, for placing offers."""
    return category_pairs(trip_categories(transactions(spark, tables_dir)))


def category_sales_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When sales of one category in half a minute exceeded those of the whole day
    before, with start, end and peak, to see which campaigns worked."""
    return sales_surges(transactions(spark, tables_dir))


def run_sales_upsert(spark: SparkSession, envelopes_stream: DataFrame, table: UpsertLog,
                     checkpoint: str, available_now: bool = True):
    """Start the sliding-window sales job: update mode, each micro-batch
    upserted into ``table`` by (window_start, window_end, category)."""
    return start(sales_stream(envelopes_stream), checkpoint=checkpoint, sink=table,
                 output_mode="update", available_now=available_now)


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through the sales job into a fresh totals table and
    return its final content."""
    run = new_run_path(spark, "category_sales")
    table = UpsertLog(f"{run}/table", WINDOW_TOTALS_KEY, WINDOW_TOTALS_SCHEMA)
    run_sales_upsert(spark, _topic_stream(spark, tables_dir), table, f"{run}/checkpoint").awaitTermination()
    return table.read(spark)


def _merged_sales(spark: SparkSession, tables_dir: str, run: str) -> UpsertLog:
    """The existing totals table after the live job has run over the topic."""
    table = UpsertLog(f"{run}/table", WINDOW_TOTALS_KEY, WINDOW_TOTALS_SCHEMA)
    table.write(spark.read.parquet(table_path(tables_dir, TOTALS_TABLE))
                .select("window_start", "window_end", "category", "total"))
    run_sales_upsert(spark, _topic_stream(spark, tables_dir), table, f"{run}/checkpoint").awaitTermination()
    return table


def category_sales_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through the sales job into the existing totals table
    and return its final content."""
    return _merged_sales(spark, tables_dir, new_run_path(spark, "category_sales_merge")).read(spark)


def correct_sales(envelopes: DataFrame, table: UpsertLog) -> None:
    """Upsert window totals in which redelivered messages (equal bytes) count once.
    Doing it again changes nothing."""
    once = envelopes.select("value").distinct()
    table.write(sliding_window_totals(parse_transactions(once, keep=[])))


def category_sales_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live sales table, compacted after the live job has run, then corrected for
    redelivered messages; where the correction has no total the stored one stays."""
    run = new_run_path(spark, "category_sales_corrected")
    table = _merged_sales(spark, tables_dir, run).compacted(spark, f"{run}/compacted")
    correct_sales(read_topic(spark, table_path(tables_dir, TOPIC_TABLE)), table)
    # The live job goes on with its checkpoint; what it had written does not come back.
    run_sales_upsert(spark, _topic_stream(spark, tables_dir), table, f"{run}/checkpoint").awaitTermination()
    return table.read(spark)


def backfill_hourly_sales(hourly: DataFrame, table: UpsertLog) -> None:
    """Upsert hourly totals into the live sales table; doing it again changes nothing."""
    table.write(hourly.select(*WINDOW_TOTALS_KEY, "total"))


def category_sales_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly spend per category with its share of the day, over all transactions;
    the totals are also written into a sales table."""
    run = new_run_path(spark, "category_sales_hourly")
    hourly_totals(transactions(spark, tables_dir)).write.parquet(f"{run}/hourly")
    hourly = spark.read.parquet(f"{run}/hourly")
    backfill_hourly_sales(hourly, UpsertLog(f"{run}/table", WINDOW_TOTALS_KEY, WINDOW_TOTALS_SCHEMA))
    return hourly


def category_totals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored window totals and totals recomputed from all transactions
    disagree, to look at before the live table is repaired."""
    stored = spark.read.parquet(table_path(tables_dir, TOTALS_TABLE))
    return differing_totals(stored, sliding_window_totals(transactions(spark, tables_dir)), WINDOW_TOTALS_KEY)


def category_sales_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window totals as a one-message-per-batch replay in broker order would keep them."""
    return arrival_order_totals(transactions(spark, tables_dir))


def late_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(message, window) pairs the one-minute watermark ignores in that replay."""
    return dropped_pairs(transactions(spark, tables_dir))


def category_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend and row count per category over every parsed transaction."""
    return daily_totals(transactions(spark, tables_dir))
