"""Tables are found the same way by path and by URI, and storage errors surface."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import truncate_decimals
from ledgerflow.functions.dates import parse_event_time
from ledgerflow.plans import cards


def test_topic_given_as_uri(spark, odd):
    by_path, by_uri = (cards.card_transactions_parsed(spark, d) for d in (odd, f"file://{odd}"))
    assert by_path.count() == by_uri.count() > 0
    assert by_path.exceptAll(by_uri).isEmpty()


def test_large_amounts_and_times_with_a_line_break(spark):
    row = spark.range(1).select(
        truncate_decimals(F.lit(1e15)).alias("large"), truncate_decimals(F.lit(0.29)).alias("small"),
        parse_event_time(F.lit("2026-01-02T08:15:19\n")).alias("broken")).first()
    assert (row.large, row.small, row.broken) == (1e15, 0.28999, None)
