"""Jobs that write tables, and the travel join on a very busy card."""

import datetime as dt
from ledgerflow.plans import benefits, cards
from ledgerflow.sinks.tables import overwrite_table, preview
from ledgerflow.sources.topics import read_topic
from ledgerflow.streaming.jobs import ingest_stream, start
from tests.test_cards import envelopes, tx

HEADER = "mes_referencia,mes_competencia,uf,codigo_municipio,municipio,codigo_favorecido,nome,data_saque,valor_texto\n"


def payment_file(folder):
    # Made-up payments: two municipalities of chosen states, one of another, one broken amount.
    path = f"{folder}/payments.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write(HEADER)
        for uf, place, amount in [("SP", "SANTOS", "10.50"), ("SP", "SANTOS", "0.25"), ("RJ", "NITEROI", "7"),
                                  ("MG", "BETIM", "99"), ("RJ", "NITEROI", "R$ 1")]:
            out.write(f"202501,202501,{uf},12,{place},00000000001,PERSON,15/01/2025,{amount}\n")
    return path


def test_state_totals_are_written_by_few_tasks(spark, scratch):
    benefits.run_benefit_totals_by_state(spark, payment_file(scratch), f"{scratch}/totals", max_writers=1)
    written = spark.read.parquet(f"{scratch}/totals")
    assert {(r.uf, r.municipio, str(r.soma_beneficios)) for r in written.collect()} == {
        ("SP", "SANTOS", "10.75"), ("RJ", "NITEROI", "7.00")}


def test_a_table_is_replaced_by_few_tasks(spark, scratch):
    rows = spark.range(0, 100, 1, 8)
    for limit, files in ((None, 8), (3, 3), (10, 8)):
        overwrite_table(rows, f"{scratch}/replaced", max_writers=limit)
        written = spark.read.parquet(f"{scratch}/replaced")
        assert len(written.inputFiles()) == files and written.count() == 100


def test_preview_shows_the_schema_and_clipped_rows(spark, capsys):
    preview(spark.createDataFrame([(1, "a" * 50), (2, "b"), (3, "c")], "k int, name string"), rows=2, width=10)
    shown = capsys.readouterr().out
    assert " |-- name: string (nullable = true)" in shown and "|  1|aaaaaaa...|" in shown
    assert "|  2|" in shown and "|  3|" not in shown and "only showing top 2 rows" in shown


def test_extract_is_split_into_good_and_failed_rows(spark, scratch):
    benefits.validate_extract(spark, payment_file(scratch), f"{scratch}/good", f"{scratch}/failed", "plain", "csv", ",")
    assert spark.read.parquet(f"{scratch}/good").count() == 4
    failed = spark.read.parquet(f"{scratch}/failed").collect()
    assert [r.valor_texto for r in failed] == ["R$ 1"] and "valor" in str(failed[0].failed)


def test_topic_is_split_into_good_and_set_aside_messages(spark, scratch):
    rows = envelopes(spark, [tx("1", "A", "2026-01-05T10:00:00"), "junk", tx("2", None, "2026-01-05T10:00:00")])
    cards.validate_topic(spark, rows, f"{scratch}/good", f"{scratch}/aside")
    assert [r.transaction for r in spark.read.parquet(f"{scratch}/good").collect()] == ["1"]
    aside = spark.read.parquet(f"{scratch}/aside").orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in aside] == [(1, "unparsable"), (2, "no_number")]


def test_console_sink_takes_every_message(spark, scratch):
    envelopes(spark, [tx("1", "A", "2026-01-05T10:00:00"), "junk"]).coalesce(1).write.parquet(f"{scratch}/topic")
    source = spark.readStream.schema(read_topic(spark, f"{scratch}/topic").schema).parquet(f"{scratch}/topic")
    query = start(ingest_stream(source, "transactions"), checkpoint=f"{scratch}/checkpoint", available_now=True)
    assert query.awaitTermination(60) and query.exception() is None
    assert sum(p.numInputRows for p in query.recentProgress) == 2
