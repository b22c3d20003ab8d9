import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.messages import parse_transactions
from ledgerflow.plans import cards as C


def envelopes(spark, payloads, start=dt.datetime(2021, 1, 5, 10, 0, 0)):
    rows = [(None, p.encode() if p is not None else None, "transactions", 0, i,
             start + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset long, timestamp timestamp, timestampType int")


def tx(tid, card, t, lat=0.0, lng=0.0, amount=1.0, category="pets"):
    # Made-up card transaction payload for the tests.
    return json.dumps({"transaction": tid, "number": card, "lat": lat, "lng": lng,
                       "amount": amount, "category": category, "eventTime": t})


def test_streamed_alerts_equal_batch(spark, sf001):
    streamed = C.impossible_travel(spark, sf001)
    batch = C.impossible_travel_batch(spark, sf001)
    key = ["transaction", "transaction2", "eventTime", "eventTime2"]
    assert Counter(map(tuple, streamed.select(*key).collect())) == \
        Counter(map(tuple, batch.select(*key).collect()))


def test_cosines_flags_same_pairs(spark, sf001):
    key = ["transaction", "transaction2", "eventTime", "eventTime2"]
    a = Counter(map(tuple, C.impossible_travel_cosines(spark, sf001).select(*key).collect()))
    b = Counter(map(tuple, C.impossible_travel_batch(spark, sf001).select(*key).collect()))
    assert a == b


def test_alerts_per_card(spark, sf001):
    alerts = C.impossible_travel_batch(spark, sf001).toPandas()
    want = alerts.groupby("number").agg(n=("speed", "size"), m=("speed", "max"), f=("eventTime", "min"))
    got = C.impossible_travel_cards(spark, sf001).toPandas().set_index("number")
    assert len(got) == len(want)
    for number, row in want.iterrows():
        assert got.loc[number, "n_alerts"] == row.n and got.loc[number, "max_speed"] == row.m
        assert got.loc[number, "first_alert"] == row.f


def test_quarantine_reasons(spark):
    msgs = [tx("1", "A", "2021-01-05T10:00:00"), "junk", None, "[]",
            json.dumps({"transaction": "2", "eventTime": "2021-01-05T10:00:00"}),
            json.dumps({"transaction": "3", "number": "A", "eventTime": "05/01/2021 10:00:00"})]
    from ledgerflow.operators.messages import card_message_status
    got = [(r.offset, r.reason) for r in card_message_status(envelopes(spark, msgs)).orderBy("offset").collect()]
    assert got == [(0, None), (1, "unparsable"), (2, "unparsable"), (3, "unparsable"),
                   (4, "no_number"), (5, "no_event_time")]


def test_encode_round_trips(spark, sf001):
    enc = C.transaction_messages_encode(spark, sf001)
    back = enc.select("partition", "offset", F.col("value").cast("binary").alias("value"),
                      F.current_timestamp().alias("timestamp"))
    reparsed = parse_transactions(back, ["partition", "offset"]).alias("r")
    orig = C.transactions(spark, sf001).alias("o")
    joined = reparsed.join(orig, ["partition", "offset"])
    bad = joined.where(~(F.col("r.transaction").eqNullSafe(F.col("o.transaction"))
                         & F.col("r.number").eqNullSafe(F.col("o.number"))
                         & F.col("r.category").eqNullSafe(F.col("o.category"))
                         & (F.abs(F.coalesce(F.col("r.amount") - F.col("o.amount"), F.lit(0.0))) <= 1.0001e-5)
                         & (F.unix_micros("o.eventTime") - F.unix_micros("r.eventTime") < 100)
                         & (F.unix_micros("o.eventTime") - F.unix_micros("r.eventTime") >= 0)))
    assert joined.count() == enc.count() and bad.count() == 0


def test_merge_keeps_stored_rows_and_overrides_produced(spark, sf001):
    merged = {tuple(r[:3]): r[3] for r in C.category_sales_merge(spark, sf001).collect()}
    produced = {tuple(r[:3]): r[3] for r in C.category_sales(spark, sf001).collect()}
    stored = {tuple(r[:3]): r[3] for r in spark.read.parquet(f"{sf001}/total_transactions.parquet").collect()}
    assert merged.keys() == produced.keys() | stored.keys()
    for k, v in merged.items():
        want = produced[k] if k in produced else stored[k]
        assert (v is None and want is None) or abs(v - want) < 1e-6


def replay_brute_force(pdf):
    """Sequential replay, one message at a time in broker order."""
    pdf = pdf.sort_values(["timestamp", "partition", "offset"])
    w, kept, dropped = None, Counter(), []
    sums = {}
    for r in pdf.itertuples():
        passes = r.eventTime is not None and not pd.isna(r.eventTime) and r.category is not None \
            and r.category != "auto"
        if not passes:
            continue
        us = int(r.eventTime.value // 1000)
        last = us - us % 15_000_000
        for start in (last, last - 15_000_000):
            end = start + 30_000_000
            if w is not None and end <= w:
                dropped.append((r.partition, r.offset, start))
            else:
                key = (start, r.category)
                kept[key] += 1
                if not pd.isna(r.amount):
                    sums[key] = sums.get(key, 0.0) + r.amount
        wm = us - 60_000_000
        w = wm if w is None else max(w, wm)
    return kept, sums, dropped


def test_arrival_replay_equals_sequential(spark, data_root):
    tables = f"{data_root}/sf0.001"
    pdf = C.transactions(spark, tables).select("partition", "offset", "timestamp", "category",
                                               "eventTime", "amount").toPandas()
    kept, sums, dropped = replay_brute_force(pdf)
    got = C.category_sales_arrival_order(spark, tables).collect()
    assert len(got) == len(kept)
    for r in got:
        key = (int(pd.Timestamp(r.window_start).value // 1000), r.category)
        assert key in kept
        want = sums.get(key)
        assert (r.total is None and want is None) or abs(r.total - want) < 1e-6
    drops = C.late_window_drops(spark, tables).collect()
    assert Counter((r.partition, r.offset, int(pd.Timestamp(r.window_start).value // 1000)) for r in drops) \
        == Counter(dropped)


def test_late_arrivals(spark, sf001):
    late = C.late_arrivals(spark, sf001).toPandas()
    t = C.transactions(spark, sf001).toPandas().dropna(subset=["eventTime"])
    delay = (t["timestamp"] - t["eventTime"]).dt.total_seconds()
    assert len(late) == int((delay > 60).sum())
    assert (late["delay_seconds"] > 60).all()


def test_daily_totals(spark, sf001):
    got = {(r.day, r.category): (r.total, r.n_rows) for r in C.category_daily_totals(spark, sf001).collect()}
    t = C.transactions(spark, sf001).toPandas().dropna(subset=["eventTime"])
    t["day"] = t["eventTime"].dt.date
    t["category"] = t["category"].astype(object).where(t["category"].notna(), None)
    want = t.groupby(["day", "category"], dropna=False).agg(total=("amount", "sum"), n=("amount", "size"))
    assert len(got) == len(want)
    assert sum(v[1] for v in got.values()) == len(t)
