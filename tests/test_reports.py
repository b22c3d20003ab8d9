"""Reports over small tables made up for these tests, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal
from glob import glob

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.upsert import differing_totals
from ledgerflow.plans import benefits, cards, ingest
from ledgerflow.schemas import ENVELOPE_SCHEMA, PAYMENT_COLUMNS, WINDOW_TOTALS_KEY
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming.jobs import ingest_into

MONDAY = dt.datetime(2026, 3, 2, 12)


def put_topic(spark, folder, name, topic, payloads):
    """Payloads as a topic of two partitions, one message a day."""
    rows = [(None, None if p is None else p.encode(), topic, i % 2, i, MONDAY + dt.timedelta(days=i), 0)
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def purchase(tid, card, clock, lat=0.0, amount=1.0, category="pets"):
    return json.dumps({"transaction": tid, "number": card, "lat": lat, "lng": 0.005, "amount": amount,
                       "category": category, "eventTime": f"2026-03-02T{clock}"})


@pytest.fixture
def card_tables(spark, scratch):
    far = purchase("2", "A", "10:01:00", 9.0)
    put_topic(spark, scratch, "card_messages", "transactions", [
        purchase("0", "A", "08:00:00", 5.0), purchase("0", "B", "08:00:00", 5.0), purchase("1", "A", "10:00:00", amount=3.0),
        far, far, purchase("3", "A", "11:59:59", category="books", amount=-2.0), None, "junk", "[]"])
    return scratch


@pytest.fixture
def payment_tables(spark, scratch):
    def row(number, uf, money, month="202601", day="01/02/2026"):
        return ("202602", month, uf, "1", "X", number, "N", day, money)
    first = [row("1", "SP", "1,00"), row("1", " sp", "2,00"), row("1", "RJ", "bad"), row("2", "SP", "5,00"), row("2", None, "5,00")]
    second = [row("1", "SP", "1,00"), row("3", "MG", "7,00", None), row("3", " ", "7,00", None)]
    for name, rows in (("benefit_payments", first), ("benefit_payments_2026", second)):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PAYMENT_COLUMNS)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_payments_in_several_states(spark, payment_tables):
    assert rows_of(benefits.benefit_beneficiary_states(spark, payment_tables)) == {
        ("1", "SP", Decimal("4.00"), 2), ("1", "RJ", None, 2)}


def test_repeated_payments(spark, payment_tables):
    assert rows_of(benefits.benefit_repeated_payments(spark, payment_tables)) == {
        ("1", "202601", 4, 3, Decimal("4.00"), Decimal("3.00")), ("2", "202601", 2, 2, Decimal("10.00"), Decimal("10.00"))}


def test_alerts_per_hour_and_places_before_them(spark, card_tables):
    assert rows_of(cards.card_alert_bursts(spark, card_tables)) == {("A", dt.datetime(2026, 3, 2, 10), 2, 1)}
    assert rows_of(cards.card_compromise_points(spark, card_tables)) == {(500, 0, 2, 1, 0.5)}


def test_sales_corrected_for_redelivered_messages(spark, odd):
    found = {tuple(r)[:3]: r.total for r in cards.category_sales_corrected(spark, odd).collect()}
    merged = {tuple(r)[:3]: r.total for r in cards.category_sales_merge(spark, odd).collect()}
    topic = spark.read.parquet(f"{odd}/card_messages.parquet").dropDuplicates(["value"])
    corrected = {tuple(r)[:3]: r.total for r in cards.sliding_window_totals(cards.parse_transactions(topic)).collect()}
    assert found == merged | corrected and found != merged


def test_stored_totals_that_disagree(spark):
    stored = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, None), (5, 5.0)], "k int, total double")
    current = spark.createDataFrame([(1, 1.001), (2, 3.0), (3, None), (4, 4.0), (6, None)], "k int, total double")
    assert rows_of(differing_totals(stored, current, ["k"])) == {
        (2, 2.0, 3.0, "stale"), (4, None, 4.0, "stale"), (5, 5.0, None, "unsupported"), (6, None, None, "missing")}


def test_repaired_totals_leave_only_unsupported_keys(spark, odd):
    audit = cards.category_totals_audit(spark, odd)
    after = differing_totals(cards.category_sales_merge(spark, odd), cards.category_sales(spark, odd), WINDOW_TOTALS_KEY)
    unsupported = audit.where("status = 'unsupported'")
    assert rows_of(after) == rows_of(unsupported)


def test_topic_published_again(spark, card_tables, scratch):
    first = cards.card_topic_replay(spark, card_tables)
    assert first.columns == ENVELOPE_SCHEMA.names
    assert {(r.partition, r.offset, r.key, r.topic) for r in first.collect()} == {
        (i % 2, i, None, "transactions") for i in (0, 1, 2, 3, 5)}
    again = f"{scratch}/again"
    first.write.parquet(f"{again}/card_messages.parquet")
    assert cards.card_topic_replay(spark, again).exceptAll(first).isEmpty()


def test_interrupted_ingest_is_complete(spark, card_tables):
    put_topic(spark, card_tables, "review_messages", "reviews", ["{}", None, "{}"])
    for _ in range(2):  # the second run finds nothing new
        found = ingest.topic_ingest_audit(spark, card_tables, f"{card_tables}/lasting")
        assert rows_of(found) == {("transactions", 0, 0, 8, 5, 0, 0), ("transactions", 1, 1, 7, 4, 0, 0),
                                  ("reviews", 0, 0, 2, 2, 0, 0), ("reviews", 1, 1, 1, 1, 0, 0)}
    commits = sorted(glob(f"{card_tables}/lasting/transactions/checkpoint/commits/[0-9]*"))
    assert len(commits) >= 2  # the first micro-batch before the stop, the others after it
    table = spark.read.parquet(f"{card_tables}/lasting/reviews/table")
    source = spark.read.parquet(f"{card_tables}/review_messages.parquet")
    damaged = table.where("offset != 0").union(table.where("offset = 1"))
    assert {(r.partition, r.n_lost, r.n_repeated) for r in ingest.ingest_audit(source, damaged).collect()} == {(0, 1, 0), (1, 0, 1)}


def test_ingest_stops_partway_and_resumes(spark, card_tables):
    own = f"{card_tables}/ingest"
    ingest.spool_topic(spark.read.parquet(f"{card_tables}/card_messages.parquet"), f"{own}/spool", files=3)
    job = ("transactions", f"{own}/table", f"{own}/checkpoint")
    one_file = read_topic_stream(spark, f"{own}/spool", max_files_per_trigger=1)
    ingest.stop_after_batch(ingest_into(one_file, *job, every="1 day"))
    assert 0 < spark.read.parquet(f"{own}/table").count() < 9
    ingest_into(one_file, *job).awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{own}/table").collect()) == [*range(9)]


def test_spool_files_grow_in_number_not_in_size(spark, scratch):
    put_topic(spark, scratch, "card_messages", "transactions", ["x" * 60] * 200)
    topic = spark.read.parquet(f"{scratch}/card_messages.parquet")
    ingest.spool_topic(topic, f"{scratch}/spool", files=2, file_bytes=2000)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/spool").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 200 and len(sizes) == 10 and max(sizes) <= 40
