"""Grouped sums, ordering and top-k.

Sums run as partial aggregation before the shuffle and a final merge after
it, so a state or municipality holding a third of all rows costs one row per
task on the wire, not a third of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: list[str], value: str | Column, alias: str,
           count_alias: str | None = None) -> DataFrame:
    """One row per distinct key (nulls form their own group): the sum of
    ``value`` with nulls skipped, null when all are null; optionally a row count."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.sum(v).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def order_desc(value: str, *keys: str) -> list[Column]:
    """Largest ``value`` first, nulls last, ties by ``keys`` ascending (binary
    order), nulls last."""
    return [F.col(value).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a fused top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows."""
    return df.orderBy(*order).limit(k)
