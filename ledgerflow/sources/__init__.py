"""Readers: delimited payment files, text tables bound by position, and topic
envelopes as batch or stream (message broker or files)."""

from ledgerflow.sources.files import bind_by_position, read_delimited, read_payment_text
from ledgerflow.sources.topics import (kafka_options, read_topic, read_topic_stream,
                                       table_path)

__all__ = ["bind_by_position", "kafka_options", "read_delimited", "read_payment_text",
           "read_topic", "read_topic_stream", "table_path"]
