"""Reference SQL (DuckDB dialect) stating what each benefit query returns.

Tests run these over the same parquet tables, registered as views under their
table names, and compare the results with the Spark queries."""

# Strict typing rules as SQL expressions over a raw text column.
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_INT = ("CASE WHEN regexp_matches(" + _STRIP + ", '^[+-]?[0-9]+$') "
        "THEN TRY_CAST(" + _STRIP + " AS INTEGER) END")
_DATE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
         "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")
_PLAIN_MONEY = ("CASE WHEN regexp_matches(" + _STRIP + ", '^[+-]?[0-9]+([.][0-9]+)?$') "
                "AND abs(TRY_CAST(" + _STRIP + " AS DECIMAL(38,2))) < 100000000 "
                "THEN CAST(TRY_CAST(" + _STRIP + " AS DECIMAL(38,2)) AS DECIMAL(10,2)) END")


def _typed(table: str, money_input: str) -> str:
    return f"""
SELECT mes_referencia, mes_competencia, uf,
       {_INT.format(c='codigo_municipio')} AS codigo_municipio,
       municipio, codigo_favorecido, nome,
       {_DATE.format(c='data_saque')} AS data_saque,
       {_PLAIN_MONEY.format(c=money_input)} AS valor
FROM {table}"""


def _failures(table: str, money_input: str) -> str:
    return f"""
SELECT * FROM (
  SELECT mes_referencia, mes_competencia, uf, codigo_municipio, municipio, codigo_favorecido,
         nome, data_saque, valor_texto,
         NULLIF(concat_ws(',',
           CASE WHEN codigo_municipio IS NOT NULL AND ({_INT.format(c='codigo_municipio')}) IS NULL
                THEN 'codigo_municipio' END,
           CASE WHEN data_saque IS NOT NULL AND ({_DATE.format(c='data_saque')}) IS NULL
                THEN 'data_saque' END,
           CASE WHEN valor_texto IS NOT NULL AND ({_PLAIN_MONEY.format(c=money_input)}) IS NULL
                THEN 'valor_texto' END), '') AS failed
  FROM {table}) t
WHERE failed IS NOT NULL"""


_LOCALE_INPUT = "translate(valor_texto, ',.', '.')"

BENEFIT_PAYMENTS_TYPED_SQL = _typed("benefit_payments", _LOCALE_INPUT)
BENEFIT_EXTRACT_TYPED_SQL = _typed("benefit_extract", "valor_texto")
BENEFIT_PAYMENTS_QUARANTINE_SQL = _failures("benefit_payments", _LOCALE_INPUT)
BENEFIT_EXTRACT_QUARANTINE_SQL = _failures("benefit_extract", "valor_texto")

UNPARSED_MONEY_TEXTS_SQL = f"""
SELECT valor_texto, count(*) AS n_rows
FROM benefit_payments
WHERE valor_texto IS NOT NULL AND ({_PLAIN_MONEY.format(c=_LOCALE_INPUT)}) IS NULL
GROUP BY valor_texto"""

BENEFIT_TOTALS_SQL = f"""
SELECT uf || ' - ' || coalesce(municipio, '') AS municipio,
       CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios
FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) t
WHERE uf IS NOT NULL AND uf <> 'AC'
GROUP BY 1"""

BENEFIT_TOTALS_TOP15_SQL = f"""
SELECT * FROM ({BENEFIT_TOTALS_SQL}) t
ORDER BY soma_beneficios DESC NULLS LAST, municipio COLLATE "binary" ASC NULLS LAST
LIMIT 15"""

BENEFIT_TOTALS_RANKED_SQL = f"""
SELECT municipio, soma_beneficios,
       CAST(row_number() OVER (ORDER BY soma_beneficios DESC NULLS LAST,
                               municipio COLLATE "binary" ASC NULLS LAST) AS INTEGER) AS position
FROM ({BENEFIT_TOTALS_SQL}) t"""

BENEFIT_TOTALS_BY_STATE_SQL = f"""
SELECT uf, municipio, CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios
FROM ({BENEFIT_EXTRACT_TYPED_SQL}) t
WHERE uf IN ('SP', 'RJ')
GROUP BY uf, municipio"""

BENEFIT_TOTALS_BY_STATE_TOP15_SQL = f"""
SELECT * FROM ({BENEFIT_TOTALS_BY_STATE_SQL}) t
ORDER BY soma_beneficios DESC NULLS LAST, uf COLLATE "binary" ASC NULLS LAST,
         municipio COLLATE "binary" ASC NULLS LAST
LIMIT 15"""

BENEFIT_TOTALS_BY_MONTH_SQL = f"""
SELECT mes_referencia, uf, CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios
FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) t
GROUP BY mes_referencia, uf"""

BENEFICIARY_TOTALS_SQL = f"""
SELECT codigo_favorecido, CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios
FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) t
GROUP BY codigo_favorecido"""

BENEFIT_STATE_TOTALS_SQL = f"""
SELECT uf, CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios
FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) t
GROUP BY uf"""

BENEFIT_TOTALS_BY_WITHDRAWAL_DATE_SQL = f"""
SELECT data_saque AS day, CAST(sum(valor) AS DECIMAL(20,2)) AS soma_beneficios,
       count(*) AS n_rows
FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) t
GROUP BY data_saque"""

_BOTH_YEARS = f"""
SELECT 2025 AS year, * FROM ({BENEFIT_PAYMENTS_TYPED_SQL}) a
UNION ALL SELECT 2026, * FROM ({_typed("benefit_payments_2026", _LOCALE_INPUT)}) b"""

BENEFICIARY_HISTORY_SQL = f"""
WITH months AS (
  SELECT codigo_favorecido, mes_referencia, list(DISTINCT codigo_municipio ORDER BY codigo_municipio) AS municipios
  FROM ({_BOTH_YEARS}) t WHERE codigo_municipio IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN municipios IS DISTINCT FROM lag(municipios) OVER (
    PARTITION BY codigo_favorecido ORDER BY mes_referencia) THEN 1 ELSE 0 END AS moved FROM months),
periods AS (
  SELECT *, sum(moved) OVER (PARTITION BY codigo_favorecido ORDER BY mes_referencia) AS period FROM marked)
SELECT codigo_favorecido, min(mes_referencia) AS first_month, max(mes_referencia) AS last_month,
       count(*) AS n_months, any_value(municipios) AS municipios
FROM periods GROUP BY codigo_favorecido, period"""


def _usual(field: str) -> str:
    text = f"upper({_STRIP.format(c=field)})"
    return f"""(SELECT codigo_municipio, arg_min(name, (-n, name)) AS name FROM (
      SELECT codigo_municipio, {text} AS name, count(*) AS n FROM both_years
      WHERE {text} <> '' GROUP BY ALL) c GROUP BY codigo_municipio)"""


BENEFIT_MUNICIPALITY_CHANGES_SQL = f"""
WITH both_years AS ({_BOTH_YEARS}),
totals AS (
  SELECT codigo_municipio, sum(valor) FILTER (year = 2025) AS a, sum(valor) FILTER (year = 2026) AS b,
         count(DISTINCT codigo_favorecido) FILTER (year = 2025) AS n_2025,
         count(DISTINCT codigo_favorecido) FILTER (year = 2026) AS n_2026,
         count(DISTINCT codigo_favorecido) AS n_any
  FROM both_years GROUP BY codigo_municipio)
SELECT t.codigo_municipio, u.name AS uf, m.name AS municipio,
       CAST(a AS DECIMAL(20,2)) AS soma_2025, CAST(b AS DECIMAL(20,2)) AS soma_2026,
       CAST(coalesce(b, 0) - coalesce(a, 0) AS DECIMAL(21,2)) AS change,
       n_2025, n_2026, n_2025 + n_2026 - n_any AS n_both
FROM totals t LEFT JOIN {_usual("uf")} u ON u.codigo_municipio = t.codigo_municipio
LEFT JOIN {_usual("municipio")} m ON m.codigo_municipio = t.codigo_municipio"""
