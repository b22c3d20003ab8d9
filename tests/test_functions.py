import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (concat_label, format_event_time,
                                  parse_day_first_date, parse_event_time, parse_int,
                                  json_string, parse_json, parse_locale_money, parse_plain_money,
                                  truncate_decimals)
from ledgerflow.schemas import TRANSACTION_JSON_SCHEMA


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def dec(s):
    import decimal
    return decimal.Decimal(s)


def test_locale_money(spark):
    cases = {"1.234,56": dec("1234.56"), "-7,5": dec("-7.50"), "  89,00 ": dec("89.00"),
             "1,005": dec("1.01"), "12.5": dec("125.00"), "99.999.999,99": dec("99999999.99"),
             "100.000.000,00": None, "R$ 1,00": None, "1,2,3": None, "": None, None: None,
             "1e3": None, "\t5,5\n": dec("5.50"), "-0,004": dec("0.00"), "+3": dec("3.00")}
    got = one_column(spark, list(cases), parse_locale_money)
    assert dict(zip(cases, got)) == cases


def test_plain_money(spark):
    cases = {"1234.56": dec("1234.56"), "1.234,56": None, "": None, "999999999.99": None,
             "99999999.994": dec("99999999.99"), "99999999.995": None, " 7.125 ": dec("7.13"),
             "-2.5": dec("-2.50"), "VALOR": None}
    got = one_column(spark, list(cases), parse_plain_money)
    assert dict(zip(cases, got)) == cases


def test_strict_int(spark):
    cases = {" 42 ": 42, "-7": -7, "+8": 8, "x000032": None, "9999999999": None,
             "2147483647": 2147483647, "2147483648": None, "1.0": None, "": None, None: None}
    assert dict(zip(cases, one_column(spark, list(cases), parse_int))) == cases


def test_day_first_date(spark):
    cases = {"15/01/2020": dt.date(2020, 1, 15), "5/1/2025": None, "31/02/2025": None,
             "2025-01-05": None, "29/02/2024": dt.date(2024, 2, 29), " 15/01/2020": None, None: None}
    assert dict(zip(cases, one_column(spark, list(cases), parse_day_first_date))) == cases


def test_event_time(spark):
    cases = {
        "2026-03-04T08:15:19.6421": dt.datetime(2026, 3, 4, 8, 15, 19, 642100),
        "2026-03-04T08:15:19": dt.datetime(2026, 3, 4, 8, 15, 19),
        "2026-03-04T08:15:19.1234567": dt.datetime(2026, 3, 4, 8, 15, 19, 123456),
        "04/03/2026 08:15:19": None, "2026-03-04 08:15:19": None, "2026-02-30T00:00:00": None,
        "2026-03-04T08:15:60": None, "2026-03-04T08:15:19Z": None, None: None,
    }
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    got = [r[0] for r in df.select(F.date_format(parse_event_time("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    want = [v.strftime("%Y-%m-%d %H:%M:%S.%f") if v else None for v in cases.values()]
    assert got == want


def test_format_event_time_truncates(spark):
    df = spark.createDataFrame([("2026-03-04T08:15:19.642199",)], "v string")
    got = df.select(format_event_time(parse_event_time("v"))).first()[0]
    assert got == "2026-03-04T08:15:19.6421"


def test_truncate_decimals(spark):
    got = one_column(spark, [91.014879, -23.161899, 0.29, None], truncate_decimals, "double")
    assert got == [91.01487, -23.16189, 0.28999, None]


def test_label_keeps_separator(spark):
    df = spark.createDataFrame([("SP", None), ("SP", "X "), ("RJ", "Y")], "a string, b string")
    assert [r[0] for r in df.select(concat_label("a", "b")).collect()] == ["SP - ", "SP - X ", "RJ - Y"]


DISTANCES = [((-23.529, -46.66, -23.528, -46.659), 150.85087509685803),
             ((0, 0, 0, 1), 111189.57696),
             ((0, 0, 0, 180), 20014123.8528),
             ((-23.1618, -46.47201, 5.1618, 0.47201), 5988738.60946),
             ((-23.52971, -46.66, -23.52971, -46.66), 0.0)]


def test_json_parse_is_permissive(spark):
    # Made-up payloads covering junk, arrays, truncation and mistyped fields.
    values = ['{"transaction":431,"amount":"x","category":"pets"}',
              '{"Transaction":"1","z":1,"amount":"1.5"}', "junk", "", "[1]",
              '{"transaction":"1","number":"2', "null", None, '{"amount":NaN}',
              '{"lat": -1.5, "eventTime": "2026-03-04T08:15:19.6421", "extra": true}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = [r[0] for r in df.select(parse_json("v", TRANSACTION_JSON_SCHEMA)).collect()]
    assert rows[0].transaction == "431" and rows[0].amount is None and rows[0].category == "pets"
    for r in rows[1:9]:
        assert r is None or all(x is None for x in r)
    assert rows[9].lat == -1.5 and rows[9].eventTime == "2026-03-04T08:15:19.6421"


def test_only_a_single_json_object_is_parsed(spark):
    # Made-up payloads with something behind the object.
    single = '{"number":"A"}'
    values = [single, f" {single}\n", "{}", f"{single} trailing", single * 2, f"{single},{single}", f"{single}]", f"{single},"]
    parsed = one_column(spark, values, lambda c: parse_json(c, TRANSACTION_JSON_SCHEMA).isNotNull())
    assert parsed == [True] * 3 + [False] * 5


def test_string_fields_hold_strings_and_numbers_only(spark):
    # Made-up payloads with mistyped card numbers.
    cases = {'"A"': "A", "431": "431", '"true"': "true", '"[1]"': "[1]", '"{"': "{", '""': "",
             "true": None, "false": None, "[1]": None, '{"a":1}': None, "null": None}
    got = one_column(spark, [f'{{"number":{v},"lat":1.5}}' for v in cases],
                     lambda c: json_string(c, parse_json(c, TRANSACTION_JSON_SCHEMA), "number"))
    assert dict(zip(cases, got)) == cases
