from collections import Counter

import pytest

from ledgerflow.plans import benefit_sql as S
from ledgerflow.plans import benefits as B
from tests.conftest import duck

CASES = [
    ("benefit_payments_typed", S.BENEFIT_PAYMENTS_TYPED_SQL),
    ("benefit_extract_typed", S.BENEFIT_EXTRACT_TYPED_SQL),
    ("benefit_payments_quarantine", S.BENEFIT_PAYMENTS_QUARANTINE_SQL),
    ("benefit_extract_quarantine", S.BENEFIT_EXTRACT_QUARANTINE_SQL),
    ("unparsed_money_texts", S.UNPARSED_MONEY_TEXTS_SQL),
    ("benefit_totals", S.BENEFIT_TOTALS_SQL),
    ("benefit_totals_top15", S.BENEFIT_TOTALS_TOP15_SQL),
    ("benefit_totals_ranked", S.BENEFIT_TOTALS_RANKED_SQL),
    ("benefit_totals_by_state", S.BENEFIT_TOTALS_BY_STATE_SQL),
    ("benefit_totals_by_state_top15", S.BENEFIT_TOTALS_BY_STATE_TOP15_SQL),
    ("benefit_totals_by_month", S.BENEFIT_TOTALS_BY_MONTH_SQL),
    ("beneficiary_totals", S.BENEFICIARY_TOTALS_SQL),
    ("benefit_state_totals", S.BENEFIT_STATE_TOTALS_SQL),
    ("benefit_totals_by_withdrawal_date", S.BENEFIT_TOTALS_BY_WITHDRAWAL_DATE_SQL),
    ("beneficiary_history", S.BENEFICIARY_HISTORY_SQL),
    ("benefit_municipality_changes", S.BENEFIT_MUNICIPALITY_CHANGES_SQL),
]


def plain(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, which, name, sql):
    tables_dir = f"{data_root}/{which}"
    got = Counter(plain(r) for r in getattr(B, name)(spark, tables_dir).collect())
    want = Counter(plain(r) for r in duck(tables_dir, ["benefit_payments", "benefit_payments_2026", "benefit_extract"]).sql(sql).fetchall())
    assert got == want


def test_quarantine_and_good_rows_cover_input(spark, odd):
    from ledgerflow.operators.payments import good_rows, quarantined_rows
    raw = B.payments(spark, odd)
    assert good_rows(raw).count() + quarantined_rows(raw).count() == raw.count()


def test_header_lines_fail_every_field(spark, odd):
    q = B.benefit_payments_quarantine(spark, odd)
    headers = q.where("valor_texto = 'VALOR_TEXTO'").collect()
    assert headers and all(r.failed == "codigo_municipio,data_saque,valor_texto" for r in headers)


def test_ranked_positions_are_dense(spark, sf001):
    rows = B.benefit_totals_ranked(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_csv_reader_binds_by_position(spark, scratch):
    # Made-up file: header names differ from the schema, one short and one long row.
    path = f"{scratch}/pay.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("A;B;C;D;E;F;G;H;I\n")
        fh.write("202001;202001;SP;7107;SAO PAULO;001;PERSON A;15/01/2020;1.234,56\n")
        fh.write("202001;202001;RJ;x;RIO;002;PERSON B;31/02/2020;7,5\n")
        fh.write("202001;202001;MG\n")
        fh.write("202001;202001;BA;1;SALVADOR;003;PERSON C;01/01/2020;1,00;extra\n")
    totals = B.run_benefit_totals(spark, path, fmt="csv", show=False)
    got = {r.municipio: r.soma_beneficios for r in totals.collect()}
    assert str(got["SP - SAO PAULO"]) == "1234.56" and str(got["RJ - RIO"]) == "7.50"
    assert got["MG - "] is None and str(got["BA - SALVADOR"]) == "1.00"


def test_partial_sink_settings_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        B.run_benefit_totals(spark, "/nonexistent/path.csv", url="jdbc:x", table="t", show=False)
