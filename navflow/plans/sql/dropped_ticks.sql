-- Ticks of days that every listed exchange had passed by more than 30 days, and the lateness that would have kept them.
WITH t AS (
  SELECT DISTINCT seq, ticker, as_of, price, exchange FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), e AS (SELECT DISTINCT exchange FROM listings WHERE exchange IS NOT NULL),
g AS (SELECT exchange, as_of, min(seq) AS seq FROM t WHERE exchange IN (FROM e) GROUP BY 1, 2),
d AS (
  SELECT CAST(day AS DATE) AS past_day
  FROM (SELECT unnest(generate_series(min(as_of)::TIMESTAMP, max(as_of)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM t)
),
x AS (SELECT past_day, exchange, min(seq) AS seq FROM d JOIN g ON g.as_of > past_day GROUP BY 1, 2),
c AS (SELECT past_day, max(seq) AS closing_seq FROM x GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM e)),
l AS (SELECT t.*, closing_seq FROM t JOIN c ON past_day = as_of + 30 AND seq > closing_seq)
SELECT l.seq, ticker, as_of, price, exchange, l.closing_seq, max(past_day - as_of) + 1 AS lateness_needed
FROM l JOIN c ON c.closing_seq < l.seq GROUP BY 1, 2, 3, 4, 5, 6
