-- Value of all of an investor's portfolios on the last valued day of each month, against the statement before.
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
), v AS (
  SELECT m.investor_id, month, end_day, count(DISTINCT portfolio_id) AS portfolios, CAST(round(sum(h.quantity * p.price) * 100) AS HUGEINT) AS vc
  FROM m JOIN holdings h ON h.investor_id = m.investor_id JOIN p ON p.ticker = h.ticker AND p.as_of = end_day GROUP BY 1, 2, 3
), l AS (SELECT *, lag(vc) OVER (PARTITION BY investor_id ORDER BY month) AS pc FROM v),
d AS (SELECT *, CASE WHEN pc > 0 THEN vc - pc ELSE 0 END AS cc FROM l),
i AS (
  SELECT investor_id, arg_max(name, seq) AS name, arg_max(city, seq) AS city FROM investor_updates
  WHERE city IS NOT NULL AND name IS NOT NULL AND updated_at IS NOT NULL AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
  GROUP BY 1
)
SELECT d.investor_id, month, end_day AS statement_day, name, city, portfolios, CAST(vc / 100 AS DECIMAL(18,2)) AS value,
  CAST(cc / 100 AS DECIMAL(18,2)) AS change,
  CAST(CASE WHEN pc > 0 THEN sign(cc) * ((2 * abs(cc) * 10000 + pc) // (2 * pc)) ELSE 0 END / 100 AS DECIMAL(18,2)) AS change_pct
FROM d LEFT JOIN i ON i.investor_id = d.investor_id
