-- Days on which investors with misspelled tickers can be valued, as stored and with the listed tickers.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker), k AS (
  SELECT translate(trim(ticker, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s, min(ticker) AS listed
  FROM (SELECT DISTINCT ticker FROM listings) GROUP BY 1 HAVING count(*) = 1
), f AS (
  SELECT h.ticker, listed FROM (SELECT DISTINCT ticker FROM holdings WHERE ticker NOT IN (SELECT ticker FROM listings)) h
  JOIN k ON k.s = translate(trim(h.ticker, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), r AS (
  SELECT investor_id, ticker, false AS fixed FROM holdings
  UNION SELECT investor_id, coalesce(listed, h.ticker), true FROM holdings h LEFT JOIN f ON f.ticker = h.ticker
), n AS (SELECT investor_id, fixed, count(*) AS n FROM r GROUP BY 1, 2),
d AS (
  SELECT r.investor_id, r.fixed, p.as_of, count(*) AS c FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2, 3
), ok AS (SELECT d.investor_id, d.fixed FROM d JOIN n ON n.investor_id = d.investor_id AND n.fixed = d.fixed AND n.n = d.c)
SELECT x.investor_id, corrections, (SELECT count(*) FROM ok WHERE ok.investor_id = x.investor_id AND NOT fixed) AS days_before,
  (SELECT count(*) FROM ok WHERE ok.investor_id = x.investor_id AND fixed) AS days_after
FROM (
  SELECT investor_id, list(DISTINCT {'ticker': h.ticker, 'listed': listed} ORDER BY {'ticker': h.ticker, 'listed': listed}) AS corrections
  FROM holdings h JOIN f ON f.ticker = h.ticker GROUP BY 1
) x
