"""Structured Streaming jobs over topic envelopes: ingest, sliding-window
sales with upserts, the impossible-travel self-join and review scoring."""

from ledgerflow.streaming.jobs import (impossible_travel_stream, ingest_stream,
                                       review_sentiment_stream, sales_stream, start)

__all__ = ["impossible_travel_stream", "ingest_stream", "review_sentiment_stream",
           "sales_stream", "start"]
