"""Benefit payment extracts: typing, validation and exact decimal totals.

Two extracts exist: the raw monthly file (``benefit_payments``, money in
Brazilian notation) and a cleaned one (``benefit_extract``, plain notation).
Every total is an exact ``decimal(20,2)`` sum with partial aggregation before
the shuffle; ranking and top-k never pull the whole result into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import concat_label, parse_locale_money, strip_ws
from ledgerflow.operators.aggregates import order_desc, sum_by, top_k
from ledgerflow.operators.beneficiaries import (HISTORY_KEY, HISTORY_SCHEMA, extend_history, municipality_changes,
                                                municipality_periods)
from ledgerflow.operators.ordering import with_position
from ledgerflow.operators.payments import (good_rows, money_rule, quarantined_rows,
                                           type_payments)
from ledgerflow.schemas import PAYMENT_COLUMNS
from ledgerflow.session import new_run_path
from ledgerflow.sinks.tables import JdbcTarget, overwrite_table, preview
from ledgerflow.sinks.upsert import UpsertLog
from ledgerflow.sources.files import read_payment_text
from ledgerflow.sources.topics import table_path

EXCLUDED_STATE = "AC"
CHOSEN_STATES = ("SP", "RJ")
TOP_K = 15


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payment_text(spark, table_path(tables_dir, "benefit_payments"))


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payment_text(spark, table_path(tables_dir, "benefit_extract"))


# ---- typing and validation ------------------------------------------------

def benefit_payments_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payment row, typed; a bad field is null, the row stays."""
    return type_payments(payments(spark, tables_dir), "locale")


def benefit_extract_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned-extract row, typed, money read as plain decimal(10,2)."""
    return type_payments(extract(spark, tables_dir), "plain")


def benefit_payments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payment rows with a field that failed to parse, naming the fields."""
    return quarantined_rows(payments(spark, tables_dir), "locale")


def benefit_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned-extract rows with a field that failed to parse, naming the fields."""
    return quarantined_rows(extract(spark, tables_dir), "plain")


def validate_extract(spark: SparkSession, input_path: str, good_path: str, quarantine_path: str,
                     notation: str = "locale", fmt: str = "parquet", sep: str = ";") -> None:
    """Write typed good rows and quarantined rows (with ``failed``) to two
    tables; together they hold every input row once."""
    raw = read_payment_text(spark, input_path, fmt, sep)
    overwrite_table(good_rows(raw, notation), good_path)
    overwrite_table(quarantined_rows(raw, notation), quarantine_path)


def unparsed_money_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct money text the money rule cannot read, with its row count."""
    raw = payments(spark, tables_dir)
    bad = raw.where(F.col("valor_texto").isNotNull() & money_rule("locale")("valor_texto").isNull())
    return bad.groupBy("valor_texto").agg(F.count(F.lit(1)).alias("n_rows"))


# ---- totals ---------------------------------------------------------------

def label_totals(typed: DataFrame, excluded_state: str = EXCLUDED_STATE) -> DataFrame:
    """Sum per ``"UF - MUNICIPIO"`` label, leaving one state out (exact match)."""
    kept = typed.where(F.col("uf").isNotNull() & (F.col("uf") != excluded_state))
    labelled = kept.select(concat_label("uf", "municipio").alias("municipio"), "valor")
    return sum_by(labelled, ["municipio"], "valor", "soma_beneficios")


def benefit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid per state-and-municipality label, all states but AC."""
    return label_totals(benefit_payments_typed(spark, tables_dir))


def benefit_totals_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen largest label totals, ties by label."""
    return top_k(benefit_totals(spark, tables_dir), TOP_K, order_desc("soma_beneficios", "municipio"))


def benefit_totals_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label total with its 1-based position by descending total."""
    return with_position(benefit_totals(spark, tables_dir), order_desc("soma_beneficios", "municipio"))


def state_municipality_totals(typed: DataFrame, states: tuple[str, ...] = CHOSEN_STATES) -> DataFrame:
    kept = typed.where(F.col("uf").isin(*states))
    return sum_by(kept, ["uf", "municipio"], "valor", "soma_beneficios")


def benefit_totals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per (state, municipality) for SP and RJ from the cleaned extract."""
    return state_municipality_totals(benefit_extract_typed(spark, tables_dir))


def benefit_totals_by_state_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen largest SP and RJ municipality totals."""
    return top_k(benefit_totals_by_state(spark, tables_dir), TOP_K,
                 order_desc("soma_beneficios", "uf", "municipio"))


def benefit_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per reference month and state, all states."""
    return sum_by(benefit_payments_typed(spark, tables_dir), ["mes_referencia", "uf"], "valor",
                  "soma_beneficios")


def beneficiary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total received per beneficiary id."""
    return sum_by(benefit_payments_typed(spark, tables_dir), ["codigo_favorecido"], "valor",
                  "soma_beneficios")


def benefit_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid per state text."""
    return sum_by(benefit_payments_typed(spark, tables_dir), ["uf"], "valor", "soma_beneficios")


def benefit_totals_by_withdrawal_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and row count per parsed withdrawal day (unparsable days as null)."""
    typed = benefit_payments_typed(spark, tables_dir).withColumnRenamed("data_saque", "day")
    return sum_by(typed, ["day"], "valor", "soma_beneficios", count_alias="n_rows")


# ---- both payment years ---------------------------------------------------

def next_year_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payment_text(spark, table_path(tables_dir, "benefit_payments_2026"))


def all_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of both payment years."""
    return payments(spark, tables_dir).unionByName(next_year_payments(spark, tables_dir))


def beneficiary_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Periods in which each beneficiary was paid in the same municipalities, from a lasting
    history: the first year's payments are stored at ``path`` (default: a new folder),
    then the next year's extend it."""
    schema = spark.createDataFrame([], HISTORY_SCHEMA).schema
    history = UpsertLog(path or new_run_path(spark, "beneficiary_history"), HISTORY_KEY, schema)
    for raw in (payments(spark, tables_dir), next_year_payments(spark, tables_dir)):
        extend_history(type_payments(raw, "locale"), history)
    return municipality_periods(history.read(spark))


def benefit_municipality_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each municipality received in 2025 and 2026, and how many beneficiaries
    stayed; municipalities are told apart by code, so spelling does not matter."""
    return municipality_changes(benefit_payments_typed(spark, tables_dir),
                                type_payments(next_year_payments(spark, tables_dir), "locale"))


def benefit_beneficiary_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beneficiaries with payments in several states, to find people who moved or
    are paid twice: one row per id and state with the total paid there. Case and
    white space around a state code do not matter; rows without one are left out."""
    rows = all_payments(spark, tables_dir).select(
        "codigo_favorecido", F.upper(strip_ws("uf")).alias("uf"), parse_locale_money("valor_texto").alias("valor"))
    totals = sum_by(rows.where("uf != ''"), ["codigo_favorecido", "uf"], "valor", "soma_beneficios")
    # One row per id and state is left here, so an id shared by many rows is small.
    states = F.count(F.lit(1)).over(Window.partitionBy("codigo_favorecido"))
    return totals.withColumn("n_states", states).where("n_states > 1")


def benefit_repeated_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beneficiaries with several payments for one accrual month: how many rows and
    how many different lines of the files, and the money of each. Equal numbers of
    both mean different payments, fewer lines mean a line that was delivered again."""
    lines = (all_payments(spark, tables_dir).where("mes_competencia is not null")
             .groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("times")))
    valor = parse_locale_money("valor_texto")
    return (lines.groupBy("codigo_favorecido", "mes_competencia")
            .agg(F.sum("times").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
                 F.sum(valor * F.col("times")).cast("decimal(20,2)").alias("soma_rows"),
                 F.sum(valor).cast("decimal(20,2)").alias("soma_lines"))
            .where("n_rows > 1"))


# ---- batch jobs -----------------------------------------------------------

def run_benefit_totals(spark: SparkSession, input_path: str, fmt: str = "csv", sep: str = ";",
                       url: str | None = None, table: str | None = None, user: str | None = None,
                       password: str | None = None, show: bool = True) -> DataFrame:
    """The batch job: read the raw file with its declared schema, total per
    label, show the 15 largest, and replace the result table with every group.
    Partial sink settings are rejected before anything is read."""
    target = JdbcTarget.from_settings(url, table, user, password)
    totals = label_totals(type_payments(read_payment_text(spark, input_path, fmt, sep), "locale"))
    if show:
        preview(top_k(totals, TOP_K, order_desc("soma_beneficios", "municipio")), TOP_K, 40)
    if target is not None:
        overwrite_table(totals, target)
    return totals


def run_benefit_totals_by_state(spark: SparkSession, input_path: str, target: JdbcTarget | str | None,
                                fmt: str = "csv", sep: str = ",", max_writers: int = 10,
                                show: bool = True) -> DataFrame:
    """The notebook job: SP and RJ totals from the cleaned extract, the 15
    largest shown, every group written with at most ``max_writers`` tasks."""
    totals = state_municipality_totals(type_payments(read_payment_text(spark, input_path, fmt, sep), "plain"))
    if show:
        preview(top_k(totals, TOP_K, order_desc("soma_beneficios", "uf", "municipio")), TOP_K, 40)
    if target is not None:
        overwrite_table(totals, target, max_writers=max_writers)
    return totals
