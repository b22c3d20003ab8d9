import datetime as dt
import json
from ledgerflow.operators.messages import encode_reviews, parse_reviews


def review_envelopes(spark, payloads):
    rows = [(None, p.encode("utf-8") if p is not None else None, "reviews", 0, i,
             dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset long, timestamp timestamp, timestampType int")


def test_parse_reviews_decodes_escapes_and_keeps_text(spark):
    # Made-up reviews: escaped and raw spellings of one text, padding, an extra field.
    payloads = ['{"cliente": "Ana", "produto": "Mesa", "opiniao": "n\\u00e3o gostei"}',
                '{"cliente": "Ana", "produto": "Mesa", "opiniao": "não gostei"}',
                '{"cliente": "Bia", "produto": null, "opiniao": "  Ótimo\\t", "nota": 5}',
                '{"cliente": "Caio", "opiniao": ""}', "junk", None]
    rows = parse_reviews(review_envelopes(spark, payloads)).orderBy("offset").collect()
    assert rows[0].opiniao == rows[1].opiniao == "não gostei"
    assert rows[2].opiniao == "  Ótimo\t" and rows[2].produto is None
    assert rows[3].opiniao == "" and rows[3].produto is None
    assert all(r.cliente is None and r.opiniao is None for r in rows[4:])


def test_encode_reviews_round_trip(spark):
    payloads = ['{"cliente": "Ana", "produto": "Mesa", "opiniao": "n\\u00e3o \\"gostei\\""}',
                '{"opiniao": "ok"}']
    parsed = parse_reviews(review_envelopes(spark, payloads), keep=["partition", "offset"])
    values = [json.loads(r.value) for r in encode_reviews(parsed).orderBy("offset").collect()]
    assert values == [{"cliente": "Ana", "produto": "Mesa", "opiniao": 'não "gostei"'},
                      {"cliente": None, "produto": None, "opiniao": "ok"}]
    assert list(values[1]) == ["cliente", "produto", "opiniao"]
