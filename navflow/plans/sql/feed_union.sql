-- Distinct typed ticks plus decoded raw tick messages, tagged by source.
WITH m AS (SELECT seq, any_value(payload) AS payload FROM tick_messages GROUP BY seq),
j AS (
  SELECT seq, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM m
), f AS (
  SELECT seq, payload, p,
    coalesce(json_type(p, '$.TICK'), 'NULL') AS tt, coalesce(json_type(p, '$.PRICE'), 'NULL') AS tp,
    coalesce(json_type(p, '$.DATE'), 'NULL') AS td, coalesce(json_type(p, '$.EXCHANGE'), 'NULL') AS te,
    json_extract_string(p, '$.PRICE') AS price_text, json_extract_string(p, '$.DATE') AS date_text
  FROM j
), g AS (
  SELECT f.*,
    p IS NULL OR tt NOT IN ('VARCHAR', 'NULL') OR td NOT IN ('VARCHAR', 'NULL') OR te NOT IN ('VARCHAR', 'NULL')
    OR NOT (tp IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT')
            OR (tp = 'VARCHAR' AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS malformed,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(date_text, 1, 4) <> '0000'
         THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS as_of,
    CAST(round(TRY_CAST(price_text AS DECIMAL(30,10)) * 10000000000) AS HUGEINT) AS x10
  FROM f
), h AS (
  SELECT g.*, sign(x10) * ((2 * abs(x10) + 100000000) // 200000000) AS price_c FROM g
), v AS (
  SELECT seq, payload, json_extract_string(p, '$.TICK') AS ticker, as_of,
    CAST(price_c / 100 AS DECIMAL(12,2)) AS price_ok, json_extract_string(p, '$.EXCHANGE') AS exchange,
    CASE WHEN malformed THEN 'malformed'
         WHEN tt = 'NULL' OR tp = 'NULL' OR td = 'NULL' THEN 'missing_field'
         WHEN as_of IS NULL THEN 'bad_date'
         WHEN price_c IS NULL OR abs(price_c) > 999999999999 THEN 'out_of_range' END AS reason
  FROM h
)
SELECT 'ticks' AS source, seq, any_value(ticker) AS ticker, any_value(as_of) AS as_of, any_value(price) AS price, any_value(exchange) AS exchange
FROM ticks GROUP BY seq
UNION ALL
SELECT 'tick_messages', seq, ticker, as_of, price_ok, exchange FROM v WHERE reason IS NULL
