-- Portfolio values at each ticker's latest price up to the day, from the day on which all its tickers have one.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker), c AS (
  SELECT CAST(d AS DATE) AS as_of FROM (SELECT unnest(generate_series(min(as_of)::TIMESTAMP, max(as_of)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM t)
  WHERE isodow(d) <= 5 AND month(d) * 100 + day(d) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), q AS (
  SELECT h.*, p.as_of AS price_day, p.price FROM (SELECT * FROM holdings CROSS JOIN c) h
  ASOF JOIN p ON p.ticker = h.ticker AND h.as_of >= p.as_of
), n AS (SELECT investor_id, portfolio_id, count(*) AS n FROM holdings GROUP BY 1, 2)
SELECT q.investor_id, q.portfolio_id, q.as_of, CAST(sum(quantity * price) AS DECIMAL(18,2)) AS value,
  CAST(coalesce(sum(quantity * price) FILTER (price_day < q.as_of), 0) AS DECIMAL(18,2)) AS carried_value,
  count(*) FILTER (price_day < q.as_of) AS carried, min(price_day) AS oldest_price_day
FROM q JOIN n ON n.investor_id = q.investor_id AND n.portfolio_id = q.portfolio_id
GROUP BY q.investor_id, q.portfolio_id, q.as_of, n.n HAVING count(*) = n.n
