-- Stored measures rounded to cents and whether they fit DECIMAL(10,2).
WITH m AS (SELECT seq, any_value(payload) AS payload FROM valuation_messages GROUP BY seq),
j AS (
  SELECT seq, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM m
), f AS (
  SELECT seq, payload, p,
    p IS NULL
    OR coalesce(json_type(p, '$.investor_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
    OR coalesce(json_type(p, '$.portfolio_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
    OR coalesce(json_type(p, '$.date'), 'NULL') NOT IN ('VARCHAR', 'NULL')
    OR coalesce(json_type(p, '$.value'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
    OR coalesce(json_type(p, '$.change'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
    OR coalesce(json_type(p, '$.change_pct'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL') AS malformed
  FROM j
), d AS (
  SELECT seq, payload, malformed,
    CASE WHEN NOT malformed THEN json_extract_string(p, '$.investor_id') END AS investor_id,
    CASE WHEN NOT malformed THEN json_extract_string(p, '$.portfolio_id') END AS portfolio_id,
    CASE WHEN NOT malformed THEN json_extract_string(p, '$.date') END AS date,
    CASE WHEN NOT malformed THEN CAST(json_extract_string(p, '$.value') AS DOUBLE) END AS value,
    CASE WHEN NOT malformed THEN CAST(json_extract_string(p, '$.change') AS DOUBLE) END AS change,
    CASE WHEN NOT malformed THEN CAST(json_extract_string(p, '$.change_pct') AS DOUBLE) END AS change_pct,
    CASE WHEN NOT malformed THEN CAST(round(TRY_CAST(json_extract_string(p, '$.value') AS DECIMAL(30,10)) * 10000000000) AS HUGEINT) END AS v10,
    CASE WHEN NOT malformed THEN CAST(round(TRY_CAST(json_extract_string(p, '$.change') AS DECIMAL(30,10)) * 10000000000) AS HUGEINT) END AS c10,
    CASE WHEN NOT malformed THEN CAST(round(TRY_CAST(json_extract_string(p, '$.change_pct') AS DECIMAL(30,10)) * 10000000000) AS HUGEINT) END AS p10
  FROM f
), c AS (
  SELECT d.*, CAST(coalesce(s.shares, 1000) AS HUGEINT) AS shares, s.shares IS NULL AS defaulted,
    CASE WHEN regexp_full_match(d.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND substr(d.date, 1, 4) <> '0000'
         THEN CAST(try_strptime(d.date, '%Y-%m-%d') AS DATE) END AS as_of,
    coalesce(length(d.investor_id) > 0, false) AND coalesce(length(d.portfolio_id) > 0, false)
      AND coalesce(length(d.date) > 0, false) AND d.value IS NOT NULL AS complete
  FROM d LEFT JOIN shares s ON s.investor_id = d.investor_id AND s.portfolio_id = d.portfolio_id
), r AS (
  SELECT c.*,
    sign(v10) * ((2 * abs(v10) + shares * 100000000) // (2 * shares * 100000000)) AS nav_c,
    sign(c10) * ((2 * abs(c10) + shares * 100000000) // (2 * shares * 100000000)) AS cps_c,
    sign(c10) * ((2 * abs(c10) + 100000000) // 200000000) AS chg_c,
    sign(p10) * ((2 * abs(p10) + 100000000) // 200000000) AS pct_c
  FROM c
), k AS (
  SELECT r.*,
    (value IS NULL OR (nav_c IS NOT NULL AND abs(nav_c) <= 9999999999)) AS nav_fits,
    (change IS NULL OR (chg_c IS NOT NULL AND abs(chg_c) <= 9999999999)) AS chg_fits,
    (change_pct IS NULL OR (pct_c IS NOT NULL AND abs(pct_c) <= 9999999999)) AS pct_fits
  FROM r
), v AS (
  SELECT k.*, nav_fits AND chg_fits AND pct_fits AS in_range,
    CASE WHEN malformed THEN 'malformed' WHEN NOT complete THEN 'missing_field'
         WHEN as_of IS NULL THEN 'bad_date' WHEN NOT (nav_fits AND chg_fits AND pct_fits) THEN 'out_of_range' END AS reason,
    CASE WHEN nav_fits THEN CAST(nav_c / 100 AS DECIMAL(10,2)) END AS nav_per_share,
    CASE WHEN chg_fits THEN CAST(chg_c / 100 AS DECIMAL(10,2)) END AS daily_change,
    CASE WHEN pct_fits THEN CAST(pct_c / 100 AS DECIMAL(10,2)) END AS daily_change_pct
  FROM k
)
SELECT seq, nav_per_share, daily_change, daily_change_pct, in_range FROM v WHERE NOT malformed AND complete AND as_of IS NOT NULL
