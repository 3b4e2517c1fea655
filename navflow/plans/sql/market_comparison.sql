-- Returns of each portfolio and of an equally weighted index of listed stocks, with beta and correlation.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
n AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2),
ok AS (SELECT c.investor_id, c.as_of FROM c JOIN n ON n.investor_id = c.investor_id WHERE c.n = n.n),
d AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS day_before FROM (SELECT DISTINCT as_of FROM p)),
g AS (
  SELECT d.as_of, avg(a.price::DOUBLE / b.price::DOUBLE) AS growth
  FROM d JOIN p a ON a.as_of = d.as_of JOIN p b ON b.as_of = d.day_before AND b.ticker = a.ticker
  WHERE a.price > 0 AND b.price > 0 AND a.ticker IN (SELECT ticker FROM listings) GROUP BY 1
), i AS (SELECT d.as_of, product(coalesce(growth, 1)) OVER (ORDER BY d.as_of) AS idx FROM d LEFT JOIN g ON g.as_of = d.as_of),
v AS (
  SELECT h.investor_id, h.portfolio_id, ok.as_of, sum(quantity * price)::DOUBLE AS value
  FROM holdings h JOIN ok ON ok.investor_id = h.investor_id JOIN p ON p.ticker = h.ticker AND p.as_of = ok.as_of GROUP BY 1, 2, 3
), w AS (
  SELECT v.*, idx, lag(value) OVER k AS value0, lag(idx) OVER k AS idx0
  FROM v JOIN i ON i.as_of = v.as_of WINDOW k AS (PARTITION BY investor_id, portfolio_id ORDER BY v.as_of)
), x AS (
  SELECT *, CASE WHEN value0 > 0 THEN (value / value0 - 1) * 100 END AS own, CASE WHEN value0 > 0 THEN (idx / idx0 - 1) * 100 END AS market FROM w
), s AS (
  SELECT investor_id, portfolio_id, arg_min(value, as_of) AS v1, arg_max(value, as_of) AS v2, arg_min(idx, as_of) AS i1, arg_max(idx, as_of) AS i2,
    covar_pop(own, market) AS together, stddev_pop(own) AS so, stddev_pop(market) AS sm
  FROM x GROUP BY 1, 2
)
SELECT investor_id, portfolio_id, CASE WHEN v1 > 0 THEN (v2 / v1 - 1) * 100 END AS return_pct, (i2 / i1 - 1) * 100 AS market_return_pct,
  CASE WHEN sm > 0 THEN together / (sm * sm) END AS beta, CASE WHEN sm > 0 AND so > 0 THEN together / (so * sm) END AS correlation
FROM s
