"""Fixed record layouts. Nothing is inferred: every reader binds one of these."""

from pyspark.sql import types as T

# Column names of the monthly benefit payment file, in file order.
PAYMENT_COLUMNS = [
    "mes_referencia", "mes_competencia", "uf", "codigo_municipio", "municipio",
    "codigo_favorecido", "nome", "data_saque", "valor_texto",
]

# A topic message as a message broker delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TRANSACTION_FIELDS = ["transaction", "number", "lat", "lng", "amount", "category", "eventTime"]

# Card transaction payload. eventTime is parsed from text by a strict rule
# afterwards, so the JSON schema reads it as a string.
TRANSACTION_JSON_SCHEMA = T.StructType([
    T.StructField("transaction", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("eventTime", T.StringType()),
])

REVIEW_FIELDS = ["cliente", "produto", "opiniao"]
REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_FIELDS])

WINDOW_TOTALS_KEY = ["window_start", "window_end", "category"]
WINDOW_TOTALS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("total", T.DoubleType()),
])
