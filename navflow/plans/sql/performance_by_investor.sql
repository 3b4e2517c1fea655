-- Returns, volatility and deepest drawdown of each investor over the last valued days of its months.
WITH u AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM u GROUP BY as_of, ticker),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
z AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2),
ok AS (SELECT c.investor_id, c.as_of FROM c JOIN z ON z.investor_id = c.investor_id WHERE c.n = z.n),
m AS (SELECT investor_id, max(as_of) AS as_of FROM ok GROUP BY investor_id, date_trunc('month', as_of)),
n AS (
  SELECT h.investor_id, m.as_of, year(m.as_of) AS y, CAST(sum(quantity * price) * 100 AS BIGINT) AS nav
  FROM holdings h JOIN m ON m.investor_id = h.investor_id JOIN p ON p.ticker = h.ticker AND p.as_of = m.as_of GROUP BY 1, 2
), w AS (
  SELECT *, lag(nav) OVER p AS prev, max(nav) OVER (p ROWS UNBOUNDED PRECEDING) AS high
  FROM n WINDOW p AS (PARTITION BY investor_id ORDER BY as_of)
), f AS (SELECT *, CASE WHEN high > 0 THEN (high - nav) / high * 100 END AS fall FROM w),
d AS (SELECT investor_id, max(fall) AS deepest FROM f WHERE fall > 0 GROUP BY 1),
t AS (
  SELECT f.investor_id, deepest, min(f.as_of) AS trough_day, arg_min(f.high, f.as_of) AS high
  FROM f JOIN d ON d.investor_id = f.investor_id AND f.fall = deepest GROUP BY 1, 2
), k AS (
  SELECT t.investor_id, deepest, trough_day, max(n.as_of) AS peak_day
  FROM t JOIN n ON n.investor_id = t.investor_id AND n.nav = t.high AND n.as_of < trough_day GROUP BY 1, 2, 3
), e AS (SELECT investor_id, y, arg_max(nav, as_of) AS nav FROM n GROUP BY 1, 2),
g AS (
  SELECT investor_id, arg_min(nav, as_of) AS first_nav, arg_max(nav, as_of) AS last_nav,
    stddev_samp(CASE WHEN prev > 0 THEN (nav - prev) / prev * 100 END) AS stddev_return_pct
  FROM w GROUP BY 1
), b AS (
  SELECT e.*, coalesce(lag(e.nav) OVER (PARTITION BY e.investor_id ORDER BY y), first_nav) AS base
  FROM e JOIN g ON g.investor_id = e.investor_id
), l AS (
  SELECT investor_id,
    list({'year': CAST(y AS INTEGER), 'return_pct': CASE WHEN base > 0 THEN (nav - base) / base * 100 END} ORDER BY y) AS yearly
  FROM b GROUP BY 1
)
SELECT g.investor_id, CASE WHEN first_nav > 0 THEN (last_nav - first_nav) / first_nav * 100 END AS total_return_pct,
  stddev_return_pct, coalesce(deepest, 0.0) AS max_drawdown_pct, peak_day, trough_day, yearly
FROM g JOIN l ON l.investor_id = g.investor_id
LEFT JOIN k ON k.investor_id = g.investor_id
