-- Daily valuations with change and percent change against the previous
-- valued day; the percent is rounded half away from zero in integer cents.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
n AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2),
ok AS (SELECT c.investor_id, c.as_of FROM c JOIN n ON n.investor_id = c.investor_id WHERE c.n = n.n),
v AS (
  SELECT h.investor_id, h.portfolio_id, p.as_of, CAST(round(sum(h.quantity * p.price) * 100) AS HUGEINT) AS vc
  FROM holdings h JOIN p ON p.ticker = h.ticker
  JOIN ok ON ok.investor_id = h.investor_id AND ok.as_of = p.as_of
  GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(vc) OVER (PARTITION BY investor_id, portfolio_id ORDER BY as_of) AS pc FROM v
), d AS (
  SELECT *, CASE WHEN pc > 0 THEN vc - pc ELSE 0 END AS cc FROM l
)
SELECT investor_id, portfolio_id, as_of,
  CAST(vc / 100 AS DECIMAL(18,2)) AS value,
  CAST(cc / 100 AS DECIMAL(18,2)) AS change,
  CAST(CASE WHEN pc > 0 THEN sign(cc) * ((2 * abs(cc) * 10000 + pc) // (2 * pc)) ELSE 0 END / 100 AS DECIMAL(18,2)) AS change_pct
FROM d
