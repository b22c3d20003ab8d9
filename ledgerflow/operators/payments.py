"""Typing and validating payment extracts.

Each checked field is typed by a strict rule; a failed field becomes null and
never nulls its row. Validation splits rows into typed good rows and
quarantined rows that name the fields that failed, in one pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (parse_day_first_date, parse_int, parse_locale_money,
                                  parse_plain_money)

CHECKED_FIELDS = ["codigo_municipio", "data_saque", "valor_texto"]


def money_rule(notation: str):
    """The money parser for ``"locale"`` (1.234,56) or ``"plain"`` (1234.56) text."""
    if notation == "locale":
        return parse_locale_money
    if notation == "plain":
        return parse_plain_money
    raise ValueError(f"unknown money notation: {notation}")


def typed_fields(notation: str = "locale") -> dict[str, Column]:
    """Typed value of each checked field, keyed by its raw column name."""
    money = money_rule(notation)
    return {
        "codigo_municipio": parse_int("codigo_municipio"),
        "data_saque": parse_day_first_date("data_saque"),
        "valor_texto": money("valor_texto"),
    }


def type_payments(raw: DataFrame, notation: str = "locale") -> DataFrame:
    """Nine typed columns; text columns are copied unchanged."""
    typed = typed_fields(notation)
    return raw.select(
        "mes_referencia", "mes_competencia", "uf",
        typed["codigo_municipio"].alias("codigo_municipio"),
        "municipio", "codigo_favorecido", "nome",
        typed["data_saque"].alias("data_saque"),
        typed["valor_texto"].alias("valor"),
    )


def with_failures(raw: DataFrame, notation: str = "locale") -> DataFrame:
    """Raw rows plus ``failed``: names of checked fields whose text is present
    but does not parse, joined by ``,`` in column order; null when none failed."""
    typed = typed_fields(notation)
    flags = [F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in CHECKED_FIELDS]
    failed = F.concat_ws(",", *flags)
    return raw.withColumn("failed", F.when(failed != "", failed))


def quarantined_rows(raw: DataFrame, notation: str = "locale") -> DataFrame:
    """Rows with at least one failed field, raw columns unchanged plus ``failed``."""
    return with_failures(raw, notation).where(F.col("failed").isNotNull())


def good_rows(raw: DataFrame, notation: str = "locale") -> DataFrame:
    """Typed rows in which no checked field failed."""
    return type_payments(with_failures(raw, notation).where(F.col("failed").isNull()), notation)
