"""Multi-batch stream scripts: one file per step, drained with
processAllAvailable, checking what each step emits and the watermark."""

import datetime as dt
import json
import os

from ledgerflow.operators.messages import parse_transactions
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.streaming.jobs import impossible_travel_stream, sales_stream, start

DAY = "2021-01-05"


def write_step(spark, folder, step, payloads):
    rows = [(None, p.encode(), "transactions", 0, step * 100 + i, dt.datetime(2021, 1, 5, 12, 0, step), 0)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset long, timestamp timestamp, timestampType int")
    staging = f"{folder}-staging-{step:03d}"
    df.coalesce(1).write.parquet(staging)
    part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
    os.rename(f"{staging}/{part}", f"{folder}/step-{step:03d}.parquet")


def sale(category, amount, clock, tid="t", card="C"):
    # Made-up card transaction for the test.
    return json.dumps({"transaction": tid, "number": card, "lat": 0.0, "lng": 0.0, "amount": amount,
                       "category": category, "eventTime": f"{DAY}T{clock}"})


def emitted(spark, name):
    rows = spark.sql(f"SELECT * FROM {name}").collect()
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    return rows


def watermark(query):
    wm = query.lastProgress["eventTime"].get("watermark")
    return wm


def test_sliding_sum_script(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    collected = []

    def collect(batch, epoch_id):
        collected.append({(r.window_start.strftime("%H:%M:%S"), r.category): r.total for r in batch.collect()})

    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    query = start(sales_stream(stream), checkpoint=f"{scratch}/ckpt", sink=collect, output_mode="update")
    steps = [
        [sale("pets", 10, "10:00:05"), sale("pets", 5, "10:00:15"), sale("auto", 99, "11:00:00"), "junk"],
        [sale("books", 1, "10:01:20")],
        [sale("pets", 2, "10:00:10")],
        [sale("books", 1, "10:05:00")],
        [sale("pets", 7, "10:00:10")],
    ]
    expected = [
        {("09:59:45", "pets"): 10, ("10:00:00", "pets"): 15, ("10:00:15", "pets"): 5},
        {("10:01:00", "books"): 1, ("10:01:15", "books"): 1},
        {("10:00:00", "pets"): 17},
        {("10:04:45", "books"): 1, ("10:05:00", "books"): 1},
        {},
    ]
    marks = ["2021-01-05T09:59:15.000Z", "2021-01-05T10:00:20.000Z", "2021-01-05T10:00:20.000Z",
             "2021-01-05T10:04:00.000Z", "2021-01-05T10:04:00.000Z"]
    try:
        for step, payloads in enumerate(steps):
            before = len(collected)
            write_step(spark, src, step, payloads)
            query.processAllAvailable()
            got = {}
            for batch in collected[before:]:
                got.update(batch)
            assert got == expected[step], f"step {step + 1}"
            assert watermark(query) == marks[step], f"step {step + 1}"
    finally:
        query.stop()


def test_self_join_script(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    pairs = []

    def collect(batch, epoch_id):
        pairs.extend((r.transaction, r.transaction2) for r in batch.collect())

    stream = read_topic_stream(spark, src, max_files_per_trigger=1)
    alerts = impossible_travel_stream(stream, max_speed_kmh=-1.0)
    query = start(alerts, checkpoint=f"{scratch}/ckpt", sink=collect, output_mode="append")
    steps = [
        [sale("x", 1, "10:00:00", "1", "A"), sale("x", 1, "10:01:00", "2", "A"),
         sale("x", 1, "10:00:00", "3", "B"), sale("x", 1, "10:00:00", "4", "B")],
        [sale("x", 1, "10:05:00", "5", "A"), sale("x", 1, "10:06:00.0001", "6", "A")],
        [sale("x", 1, "10:30:00", "7", "C")],
        [sale("x", 1, "10:02:00", "8", "A")],
    ]
    expected = [{("1", "2"), ("3", "4"), ("4", "3")}, {("1", "5"), ("2", "5"), ("5", "6")}, set(), set()]
    try:
        for step, payloads in enumerate(steps):
            before = len(pairs)
            write_step(spark, src, step, payloads)
            query.processAllAvailable()
            assert set(pairs[before:]) == expected[step], f"step {step + 1}"
    finally:
        query.stop()


def test_few_purchases_are_kept_twice_in_the_join_state(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    write_step(spark, src, 0, [sale("x", 1, f"10:{k:02d}:00", str(k), f"card {k % 20}") for k in range(60)])
    query = start(impossible_travel_stream(read_topic_stream(spark, src)), checkpoint=f"{scratch}/ckpt",
                  sink=lambda batch, _: batch.collect(), output_mode="append", available_now=True)
    query.awaitTermination()
    kept = sum(state.numRowsUpdated for p in query.recentProgress for state in p.stateOperators)
    assert 2 * 60 <= kept <= 2.25 * 60  # one row for each side, and a second where a span reaches back over a bucket's edge
