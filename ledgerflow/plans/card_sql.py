"""Reference SQL (DuckDB dialect) stating what the card topic queries return,
for queries whose results hold no floating-point sums or trigonometry and so
compare exactly. Tests run these over the same parquet tables, registered as
views under their table names."""

# Every message parsed: strings keep number text, doubles accept only JSON
# numbers, eventTime is strict zoneless text read as UTC, cut to microseconds.
CARD_TRANSACTIONS_PARSED_SQL = r"""
WITH msg AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM card_messages),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM msg),
f AS (
  SELECT "partition", "offset", "timestamp", v, is_obj,
    CASE WHEN is_obj THEN CASE json_type(v, '$.transaction') WHEN 'VARCHAR' THEN json_extract_string(v, '$.transaction')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.transaction') AS VARCHAR) END END AS "transaction",
    CASE WHEN is_obj THEN CASE json_type(v, '$.number') WHEN 'VARCHAR' THEN json_extract_string(v, '$.number')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.number') AS VARCHAR) END END AS number,
    CASE WHEN is_obj AND json_type(v, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(v, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN is_obj AND json_type(v, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(v, '$.lng') AS DOUBLE) END AS lng,
    CASE WHEN is_obj AND json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(v, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN is_obj THEN CASE json_type(v, '$.category') WHEN 'VARCHAR' THEN json_extract_string(v, '$.category')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.category') AS VARCHAR) END END AS category,
    CASE WHEN is_obj AND json_type(v, '$.eventTime') = 'VARCHAR' THEN json_extract_string(v, '$.eventTime') END AS et
  FROM obj)
SELECT "partition", "offset", "timestamp", "transaction", number, lat, lng, amount, category,
  CASE WHEN regexp_matches(et, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
       THEN timezone('UTC', try_strptime(substr(et, 1, 19), '%Y-%m-%dT%H:%M:%S')
            + to_microseconds(CAST(rpad(coalesce(substr(et, 21, 6), ''), 6, '0') AS BIGINT))) END AS "eventTime"
FROM f"""

LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", number, category, "eventTime", "timestamp",
       (epoch_us("timestamp") - epoch_us("eventTime")) / 1000000.0 AS delay_seconds
FROM ({CARD_TRANSACTIONS_PARSED_SQL}) t
WHERE "eventTime" IS NOT NULL AND epoch_us("timestamp") - epoch_us("eventTime") > 60000000"""

CARD_MESSAGE_QUARANTINE_SQL = f"""
SELECT t."partition", t."offset", decode(m.value) AS value_text,
       CASE WHEN NOT coalesce(CASE WHEN json_valid(decode(m.value)) THEN json_type(decode(m.value)) = 'OBJECT' END,
                              false) THEN 'unparsable'
            WHEN t.number IS NULL THEN 'no_number' ELSE 'no_event_time' END AS reason
FROM ({CARD_TRANSACTIONS_PARSED_SQL}) t
JOIN card_messages m ON m."partition" = t."partition" AND m."offset" = t."offset"
WHERE t.number IS NULL OR t."eventTime" IS NULL"""

CATEGORY_BASKETS_SQL = f"""
WITH bought AS (
  SELECT number, category, epoch_us("eventTime") AS micros FROM ({CARD_TRANSACTIONS_PARSED_SQL}) t
  WHERE number IS NOT NULL AND category IS NOT NULL AND "eventTime" IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN micros - lag(micros) OVER (PARTITION BY number ORDER BY micros) <= 300000000 THEN 0 ELSE 1 END AS starts
  FROM bought),
numbered AS (
  SELECT number, category, sum(starts) OVER (PARTITION BY number ORDER BY micros) AS trip FROM marked),
trips AS (SELECT DISTINCT number, trip, category FROM numbered),
single AS (SELECT category, count(*) AS n FROM trips GROUP BY category),
pairs AS (
  SELECT a.category, b.category AS category2, count(*) AS n_both
  FROM trips a JOIN trips b ON a.number = b.number AND a.trip = b.trip AND a.category <> b.category GROUP BY ALL)
SELECT p.category, p.category2, a.n AS n_trips, p.n_both, CAST(p.n_both AS DOUBLE) / a.n AS confidence,
       (CAST(p.n_both AS DOUBLE) / a.n)
       / (CAST(b.n AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT number, trip FROM trips) x)) AS lift
FROM pairs p JOIN single a ON a.category = p.category JOIN single b ON b.category = p.category2"""
