-- Monthly mean NAV per share from ticks, holdings and shares.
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
  SELECT l.*, CASE WHEN pc > 0 THEN vc - pc ELSE 0 END AS cc,
         CASE WHEN pc > 0 THEN sign(vc - pc) * ((2 * abs(vc - pc) * 10000 + pc) // (2 * pc)) ELSE 0 END AS pct_h,
         CAST(coalesce(s.shares, 1000) AS HUGEINT) AS sh
  FROM l LEFT JOIN shares s ON s.investor_id = l.investor_id AND s.portfolio_id = l.portfolio_id
), e AS (
  SELECT *, sign(vc) * ((2 * abs(vc) + sh) // (2 * sh)) AS nav_c,
            sign(cc) * ((2 * abs(cc) + sh) // (2 * sh)) AS cps_c
  FROM d
)
SELECT investor_id, portfolio_id, CAST(date_trunc('month', as_of) AS DATE) AS month,
  avg(CAST(nav_c AS DOUBLE) / 100) AS avg_nav
FROM e
WHERE abs(nav_c) <= 9999999999 AND abs(cc) <= 9999999999 AND abs(pct_h) <= 9999999999
GROUP BY 1, 2, 3
