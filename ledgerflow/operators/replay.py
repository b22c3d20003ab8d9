"""Replaying a topic one message per micro-batch, in broker order, to see
exactly what an event-time watermark keeps and drops.

Before message k the watermark is the greatest event time among earlier
messages that pass the filter, minus the allowed delay. That running maximum
over broker order is computed with range slices (see ``ordering``), never a
single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import range_slices, running_max_before
from ledgerflow.operators.windows import sales_filter, windows_of

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def arrival_windows(tx: DataFrame, delay_seconds: int = 60,
                    partitions: int | None = None) -> DataFrame:
    """One row per (passing message, window): partition, offset, category,
    eventTime, amount, window_start, window_end, watermark (null before the
    first passing message) and ``late`` = window_end <= watermark."""
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    base = tx.select("partition", "offset", "timestamp", "category", "eventTime", "amount").where(sales_filter())
    sliced = range_slices(base, order, partitions)
    marked = running_max_before(sliced, F.col("eventTime"), order, "_max_before")
    watermark = F.col("_max_before") - F.expr(f"INTERVAL '{int(delay_seconds)}' SECOND")
    return (marked.withColumn("watermark", watermark)
            .select("partition", "offset", "category", "eventTime", "amount", "watermark",
                    F.explode(windows_of("eventTime")).alias("w"))
            .select("partition", "offset", "category", "eventTime", "amount",
                    "w.window_start", "w.window_end", "watermark",
                    F.coalesce(F.col("w.window_end") <= F.col("watermark"), F.lit(False)).alias("late")))


def arrival_order_totals(tx: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Window totals counting only the (message, window) pairs the watermark kept."""
    return (arrival_windows(tx, delay_seconds).where(~F.col("late"))
            .groupBy("window_start", "window_end", "category")
            .agg(F.sum("amount").alias("total")))


def late_window_drops(tx: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """The (message, window) pairs the watermark ignored, with the watermark."""
    return (arrival_windows(tx, delay_seconds).where(F.col("late"))
            .select("partition", "offset", "category", "eventTime",
                    "window_start", "window_end", "watermark"))
