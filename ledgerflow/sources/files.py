"""Payment files: semicolon or comma text with a header, bound to the declared
schema by position rather than by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import PAYMENT_COLUMNS


def bind_by_position(df: DataFrame, names: list[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Rename the first ``len(names)`` columns to ``names`` by position, cast to
    text; missing trailing columns become null and extra columns are dropped."""
    cols = []
    for i, name in enumerate(names):
        if i < len(df.columns):
            cols.append(F.col(f"`{df.columns[i]}`").cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   names: list[str] = PAYMENT_COLUMNS, header: bool = True) -> DataFrame:
    """Read delimited text with every field as a string, bound by position.

    Typing happens afterwards with strict column rules, so one bad field never
    nulls its row: short rows are padded with nulls and long rows lose the extra
    fields (CSV ``PERMISSIVE`` mode)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("enforceSchema", "true").option("mode", "PERMISSIVE")
            .csv(path))


def read_payment_text(spark: SparkSession, path: str, fmt: str = "parquet",
                      sep: str = ";") -> DataFrame:
    """The payment extract as nine text columns, from parquet or delimited text."""
    if fmt == "parquet":
        return bind_by_position(spark.read.parquet(path))
    if fmt == "csv":
        return read_delimited(spark, path, sep=sep)
    raise ValueError(f"unsupported payment file format: {fmt}")
