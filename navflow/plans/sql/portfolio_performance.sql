-- Returns, volatility and deepest drawdown of each portfolio over its NAV history, in whole cents.
WITH n AS (
  SELECT investor_id, portfolio_id, as_of, year(as_of) AS y, CAST(nav_per_share * 100 AS BIGINT) AS nav FROM nav_history
), w AS (
  SELECT *, lag(nav) OVER p AS prev, max(nav) OVER (p ROWS UNBOUNDED PRECEDING) AS high
  FROM n WINDOW p AS (PARTITION BY investor_id, portfolio_id ORDER BY as_of)
), f AS (SELECT *, CASE WHEN high > 0 THEN (high - nav) / high * 100 END AS fall FROM w),
d AS (SELECT investor_id, portfolio_id, max(fall) AS deepest FROM f WHERE fall > 0 GROUP BY 1, 2),
t AS (
  SELECT f.investor_id, f.portfolio_id, deepest, min(f.as_of) AS trough_day, arg_min(f.high, f.as_of) AS high
  FROM f JOIN d ON d.investor_id = f.investor_id AND d.portfolio_id = f.portfolio_id AND f.fall = deepest GROUP BY 1, 2, 3
), k AS (
  SELECT t.investor_id, t.portfolio_id, deepest, trough_day, max(n.as_of) AS peak_day
  FROM t JOIN n ON n.investor_id = t.investor_id AND n.portfolio_id = t.portfolio_id AND n.nav = t.high AND n.as_of < trough_day GROUP BY 1, 2, 3, 4
), e AS (SELECT investor_id, portfolio_id, y, arg_max(nav, as_of) AS nav FROM n GROUP BY 1, 2, 3),
g AS (
  SELECT investor_id, portfolio_id, arg_min(nav, as_of) AS first_nav, arg_max(nav, as_of) AS last_nav,
    stddev_samp(CASE WHEN prev > 0 THEN (nav - prev) / prev * 100 END) AS stddev_return_pct
  FROM w GROUP BY 1, 2
), b AS (
  SELECT e.*, coalesce(lag(e.nav) OVER (PARTITION BY e.investor_id, e.portfolio_id ORDER BY y), first_nav) AS base
  FROM e JOIN g ON g.investor_id = e.investor_id AND g.portfolio_id = e.portfolio_id
), l AS (
  SELECT investor_id, portfolio_id,
    list({'year': CAST(y AS INTEGER), 'return_pct': CASE WHEN base > 0 THEN (nav - base) / base * 100 END} ORDER BY y) AS yearly
  FROM b GROUP BY 1, 2
)
SELECT g.investor_id, g.portfolio_id, CASE WHEN first_nav > 0 THEN (last_nav - first_nav) / first_nav * 100 END AS total_return_pct,
  stddev_return_pct, coalesce(deepest, 0.0) AS max_drawdown_pct, peak_day, trough_day, yearly
FROM g JOIN l ON l.investor_id = g.investor_id AND l.portfolio_id = g.portfolio_id
LEFT JOIN k ON k.investor_id = g.investor_id AND k.portfolio_id = g.portfolio_id
