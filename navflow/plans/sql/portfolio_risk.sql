-- Losses of the last valued positions under the price moves between all consecutive valued days.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
n AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2),
ok AS (SELECT c.investor_id, c.as_of FROM c JOIN n ON n.investor_id = c.investor_id WHERE c.n = n.n),
d AS (
  SELECT *, lag(as_of) OVER (PARTITION BY investor_id ORDER BY as_of) AS day_before, max(as_of) OVER (PARTITION BY investor_id) AS last_day FROM ok
), v AS (
  SELECT h.investor_id, h.portfolio_id, CAST(sum(quantity * price) AS DECIMAL(18,2)) AS value
  FROM holdings h JOIN d ON d.investor_id = h.investor_id AND d.as_of = d.last_day JOIN p ON p.ticker = h.ticker AND p.as_of = d.as_of GROUP BY 1, 2
), s AS (
  SELECT h.investor_id, h.portfolio_id, d.as_of,
    sum(quantity::DOUBLE * (l.price * 100)::DOUBLE * (((b.price - a.price) * 100)::DOUBLE / nullif((b.price * 100)::DOUBLE, 0)) ORDER BY h.ticker) / 100 AS loss
  FROM holdings h JOIN d ON d.investor_id = h.investor_id
  JOIN p a ON a.ticker = h.ticker AND a.as_of = d.as_of JOIN p b ON b.ticker = h.ticker AND b.as_of = d.day_before
  JOIN p l ON l.ticker = h.ticker AND l.as_of = d.last_day
  GROUP BY 1, 2, 3 HAVING min(a.price) > 0 AND min(b.price) > 0
), o AS (
  SELECT *, row_number() OVER (PARTITION BY investor_id, portfolio_id ORDER BY loss DESC, as_of) AS i, count(*) OVER (PARTITION BY investor_id, portfolio_id) AS n
  FROM s
), f AS (
  SELECT investor_id, portfolio_id, max(n) AS scenarios, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall, arg_min(as_of, i) AS worst_day
  FROM o WHERE i <= (n + 19) // 20 GROUP BY 1, 2
)
SELECT v.investor_id, v.portfolio_id, value, coalesce(scenarios, 0) AS scenarios, value_at_risk, expected_shortfall, worst_day
FROM v LEFT JOIN f ON f.investor_id = v.investor_id AND f.portfolio_id = v.portfolio_id
