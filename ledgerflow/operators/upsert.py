"""Comparing a keyed table of totals with totals computed anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_totals(stored: DataFrame, current: DataFrame, key: list[str],
                     tolerance: float = 0.01) -> DataFrame:
    """Keys on which two tables of totals disagree: ``missing`` from the stored one,
    ``unsupported`` by the current one, or ``stale`` where both have a total and
    they differ by more than ``tolerance``, or only one of them is null."""
    both = (stored.select(*key, F.col("total").alias("stored_total"), F.lit(True).alias("_stored"))
            .join(current.select(*key, "total", F.lit(True).alias("_current")), key, "full"))
    agree = F.coalesce(F.abs(F.col("stored_total") - F.col("total")) <= tolerance,
                       F.col("stored_total").isNull() & F.col("total").isNull())
    status = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_current").isNull(), "unsupported")
              .when(~agree, "stale"))
    return both.select(*key, "stored_total", "total", status.alias("status")).where("status is not null")
