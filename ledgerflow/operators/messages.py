"""Topic messages to typed records and back.

Parsing is per row and stateless, so it runs identically on a bounded table
and on a stream; the payload is parsed once and its fields lifted to columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import (decode_payload, encode_json, format_event_time,
                                  json_elements, json_string, only_object,
                                  parse_event_time, truncate_decimals)
from ledgerflow.schemas import REVIEW_FIELDS, REVIEW_SCHEMA, TRANSACTION_JSON_SCHEMA

ENVELOPE_COLUMNS = ["partition", "offset", "timestamp"]


def parsed_once(envelopes: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``keep`` plus ``columns``, each evaluated once per row.

    The columns are computed in one projection, where Spark shares the common
    JSON parse between them. A filter on a parsed field would otherwise be
    pushed below that projection and re-parse the message for every field it
    mentions; passing the computed row through a one-element ``inline`` keeps
    later filters above the parse."""
    computed = envelopes.select(*keep, *columns)
    names = computed.columns
    return computed.select(F.inline(F.array(F.struct(*[F.col(f"`{n}`") for n in names]))))


def parse_transactions(envelopes: DataFrame, keep: list[str] = ENVELOPE_COLUMNS) -> DataFrame:
    """Envelope columns ``keep`` plus the seven transaction fields; eventTime
    is read strictly as zoneless UTC time."""
    return parsed_once(_with_payload(envelopes, TRANSACTION_JSON_SCHEMA), keep, _transaction_columns())


def _with_payload(envelopes: DataFrame, schema: T.StructType) -> DataFrame:
    """Adds the message as text and as parsed. The steps are columns of their own,
    which Spark does not repeat for each field, so a message is parsed once."""
    return (envelopes.withColumn("_text", decode_payload("value"))
            .withColumn("_elements", json_elements("_text", schema))
            .withColumn("_payload", only_object("_elements")))


def _transaction_columns() -> list[Column]:
    payload = F.col("_payload")
    fields = [json_string("_text", payload, f.name).alias(f.name) if f.dataType == T.StringType()
              else payload.getField(f.name).alias(f.name) for f in TRANSACTION_JSON_SCHEMA[:-1]]
    return [*fields, parse_event_time(payload.getField("eventTime")).alias("eventTime")]


def parse_reviews(envelopes: DataFrame, keep: list[str] = ENVELOPE_COLUMNS) -> DataFrame:
    """Envelope columns ``keep`` plus cliente, produto and opiniao as sent
    (escapes decoded, texts otherwise untouched)."""
    return parsed_once(_with_payload(envelopes, REVIEW_SCHEMA), keep,
                       [json_string("_text", F.col("_payload"), c).alias(c) for c in REVIEW_FIELDS])


def card_message_status(envelopes: DataFrame) -> DataFrame:
    """Parsed transactions plus ``value_text`` and ``reason``: null for a good
    message, else 'unparsable', 'no_number' or 'no_event_time' (first that applies)."""
    tx = parsed_once(_with_payload(envelopes, TRANSACTION_JSON_SCHEMA), ENVELOPE_COLUMNS,
                     [F.col("_text").alias("value_text"), F.col("_payload").isNotNull().alias("_object"),
                      *_transaction_columns()])
    reason = (F.when(~F.col("_object"), F.lit("unparsable"))
              .when(F.col("number").isNull(), F.lit("no_number"))
              .when(F.col("eventTime").isNull(), F.lit("no_event_time")))
    return tx.withColumn("reason", reason).drop("_object")


def late_arrivals(tx: DataFrame, max_delay_seconds: int = 60) -> DataFrame:
    """Messages whose broker time is more than ``max_delay_seconds`` after
    their event time, with the delay in seconds (microsecond precision)."""
    delay_us = F.unix_micros("timestamp") - F.unix_micros("eventTime")
    return (tx.where(F.col("eventTime").isNotNull())
            .withColumn("delay_seconds", delay_us / F.lit(1_000_000.0))
            .where(delay_us > F.lit(max_delay_seconds * 1_000_000))
            .select("partition", "offset", "number", "category", "eventTime", "timestamp",
                    "delay_seconds"))


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Transactions as producer messages: doubles cut to five decimals, times
    as ``yyyy-MM-ddTHH:mm:ss.SSSS``, keys in schema order, nulls as JSON null."""
    body = encode_json(
        F.col("transaction"), F.col("number"),
        truncate_decimals("lat").alias("lat"), truncate_decimals("lng").alias("lng"),
        truncate_decimals("amount").alias("amount"), F.col("category"),
        format_event_time("eventTime").alias("eventTime"))
    return tx.select("partition", "offset", body.alias("value"))


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews as producer messages with keys cliente, produto, opiniao."""
    return reviews.select("partition", "offset", encode_json(*REVIEW_FIELDS).alias("value"))
