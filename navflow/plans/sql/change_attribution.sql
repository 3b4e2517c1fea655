-- Each holding's part in its portfolio's change between the last valued days of consecutive months.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
n AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2),
ok AS (SELECT c.investor_id, c.as_of FROM c JOIN n ON n.investor_id = c.investor_id WHERE c.n = n.n),
m AS (
  SELECT investor_id, date_trunc('month', as_of)::DATE AS month, max(as_of) AS end_day, min(as_of) AS first_day FROM ok GROUP BY 1, 2
), b AS (
  SELECT *, coalesce(lag(end_day) OVER (PARTITION BY investor_id ORDER BY month), first_day) AS base_day FROM m
)
SELECT h.investor_id, h.portfolio_id, b.month, h.ticker, CAST(h.quantity * (e.price - s.price) AS DECIMAL(18,2)) AS contribution
FROM holdings h JOIN b ON b.investor_id = h.investor_id
JOIN p e ON e.ticker = h.ticker AND e.as_of = b.end_day
JOIN p s ON s.ticker = h.ticker AND s.as_of = b.base_day
