"""Global order without a single-task window.

A window function with no partition key moves every row through one task.
Instead rows are range-partitioned by the order (bounds come from sampling, so
even a value shared by a third of the rows only widens its own range), each
task works through its own slice, and a table with one row per partition
carries what earlier partitions contribute. That table is bounded by the
partition count, so broadcasting it is always safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir

PART, ROW_ID = "_range_part", "_row_id"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_slices(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with their slice
    number and an id that rises within it, and checkpointed to the shared folder so every later pass sees the
    same slices (and a lost executor does not reshuffle them)."""
    shared_dir(df.sparkSession)
    n = _partition_count(df, partitions)
    sliced = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id()).withColumn(ROW_ID, F.monotonically_increasing_id()))
    return sliced.checkpoint(eager=True)


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order`` (which should be total),
    numbering 1..count with no gaps."""
    sliced = range_slices(df, order, partitions)
    counts = sliced.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"), F.min(ROW_ID).alias("_first"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (sliced.join(F.broadcast(offsets.select(PART, "_offset", "_first")), PART)
            .withColumn(name, (F.col("_offset") + F.col(ROW_ID) - F.col("_first") + 1).cast("int"))
            .drop(PART, ROW_ID, "_offset", "_first"))


def running_max_before(sliced: DataFrame, value: Column, order: list[Column],
                       name: str) -> DataFrame:
    """Add ``name`` = greatest ``value`` over all rows strictly earlier in
    ``order`` (null values ignored; null when there is none). ``sliced`` comes
    from :func:`range_slices` with the same order."""
    slice_max = sliced.groupBy(PART).agg(F.max(value).alias("_slice_max"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select(PART, F.max("_slice_max").over(before).alias("_carried"))
    within = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.join(F.broadcast(carried), PART, "left")
            .withColumn(name, F.greatest(F.col("_carried"), F.max(value).over(within)))
            .drop("_carried", PART, ROW_ID))
