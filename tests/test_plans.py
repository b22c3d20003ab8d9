"""Physical plans: filters and projections reach the scan, top-k is fused,
no Python evaluation or cartesian product appears in the pipelines."""

from ledgerflow.plans import benefits as B
from ledgerflow.plans import cards as C


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(text):
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_benefit_totals_reads_three_columns(spark, sf001):
    text = plan(B.benefit_totals(spark, sf001))
    assert_native(text)
    assert "ReadSchema: struct<uf:string,municipio:string,valor_texto:string>" in text
    assert "PushedFilters: [IsNotNull(uf), Not(EqualTo(uf,AC))]" in text


def test_top15_is_fused(spark, sf001):
    text = plan(B.benefit_totals_top15(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert_native(text)


def test_state_filter_is_pushed(spark, sf001):
    text = plan(B.benefit_totals_by_state(spark, sf001))
    assert "PushedFilters: [In(uf, [RJ,SP])]" in text


def test_card_pairs_is_an_equi_join(spark, sf001):
    text = plan(C.card_pairs_within_span(spark, sf001))
    assert_native(text)
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text or "BroadcastHashJoin" in text


def test_card_queries_stay_native(spark, sf001):
    for fn in (C.category_daily_totals, C.late_arrivals, C.transaction_messages_encode,
               C.card_message_quarantine):
        assert_native(plan(fn(spark, sf001)))
