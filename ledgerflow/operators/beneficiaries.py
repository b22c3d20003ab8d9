"""Where beneficiaries are paid over the months, and how municipalities change from
year to year.

A history is kept as one row per beneficiary and month with the municipalities of that
month. So a later file may add to any month, and periods are derived when it is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import strip_ws
from ledgerflow.sinks.upsert import UpsertLog

HISTORY_KEY = ["codigo_favorecido", "mes_referencia"]
HISTORY_SCHEMA = "codigo_favorecido string, mes_referencia string, municipios array<int>"


def monthly_municipalities(typed: DataFrame) -> DataFrame:
    """Per beneficiary and month the municipalities of its payments, ascending. Rows
    without a municipality code are left out."""
    return (typed.where("codigo_municipio is not null").groupBy(*HISTORY_KEY)
            .agg(F.array_sort(F.collect_set("codigo_municipio")).alias("municipios")))


def extend_history(typed: DataFrame, table: UpsertLog) -> None:
    """Add payments to the stored history. Only months that change are written, so
    adding the same payments again changes nothing."""
    stored = table.read(typed.sparkSession).withColumn("stored", F.col("municipios"))
    added = monthly_municipalities(typed).withColumn("stored", F.lit(None).cast("array<int>"))
    together = stored.unionByName(added).groupBy(*HISTORY_KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("municipios")))).alias("municipios"),
        F.max("stored").alias("stored"))
    table.write(together.where(~F.col("municipios").eqNullSafe(F.col("stored"))).drop("stored"))


def municipality_periods(history: DataFrame) -> DataFrame:
    """The longest runs of a beneficiary's months with the same municipalities. Months
    without payments are passed over."""
    months = Window.partitionBy("codigo_favorecido").orderBy("mes_referencia")
    moved = ~F.col("municipios").eqNullSafe(F.lag("municipios").over(months))
    return (history.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(months))
            .groupBy("codigo_favorecido", "period")
            .agg(F.min("mes_referencia").alias("first_month"), F.max("mes_referencia").alias("last_month"),
                 F.count(F.lit(1)).alias("n_months"), F.first("municipios").alias("municipios"))
            .drop("period"))


def _usual_names(typed: DataFrame) -> DataFrame:
    """Per municipality code its most frequent state and name, in upper case and without
    white space around them; ties go to the first in binary order."""
    texts = [F.struct(F.lit(c).alias("field"), F.upper(strip_ws(c)).alias("text")) for c in ("uf", "municipio")]
    counts = (typed.where("codigo_municipio is not null").select("codigo_municipio", F.inline(F.array(*texts)))
              .where("text != ''").groupBy("codigo_municipio", "field", "text").agg(F.count(F.lit(1)).alias("n")))
    best = lambda field: F.min(F.when(F.col("field") == field, F.struct(-F.col("n"), "text")))["text"].alias(field)
    return counts.groupBy("codigo_municipio").agg(best("uf"), best("municipio"))


def municipality_changes(before: DataFrame, after: DataFrame, years: tuple[int, int] = (2025, 2026)) -> DataFrame:
    """Per municipality code: the sums of two years, their difference, and the different
    beneficiaries of each year and of both. Payments without a code form one group. Payments
    are first summed per code and beneficiary, so that large cities are spread over tasks."""
    first, second = years
    rows = before.withColumn("year", F.lit(first)).unionByName(after.withColumn("year", F.lit(second)))
    in_year = lambda year, value: F.when(F.col("year") == year, value)
    people = rows.groupBy("codigo_municipio", "codigo_favorecido").agg(*[
        column for y in years for column in (F.sum(in_year(y, F.col("valor"))).cast("decimal(20,2)").alias(f"soma_{y}"),
                                             F.count(in_year(y, F.col("codigo_favorecido"))).alias(f"n_{y}"))])
    paid = {y: F.col(f"n_{y}") > 0 for y in years}
    totals = people.groupBy("codigo_municipio").agg(
        *[F.sum(f"soma_{y}").cast("decimal(20,2)").alias(f"soma_{y}") for y in years],
        *[F.count_if(paid[y]).alias(f"n_{y}") for y in years], F.count_if(paid[first] & paid[second]).alias("n_both"))
    sum_of = lambda year: F.coalesce(F.col(f"soma_{year}"), F.lit(0).cast("decimal(20,2)"))
    return totals.join(_usual_names(rows), "codigo_municipio", "left").select(
        "codigo_municipio", "uf", "municipio", f"soma_{first}", f"soma_{second}",
        (sum_of(second) - sum_of(first)).cast("decimal(21,2)").alias("change"), f"n_{first}", f"n_{second}", "n_both")
