-- Mean and sample deviation of NAV per share over 2020-2024, every portfolio.
SELECT investor_id, portfolio_id,
  avg(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(nav_per_share AS DOUBLE) END) AS period_mean_nav,
  stddev_samp(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(nav_per_share AS DOUBLE) END) AS period_stddev_nav
FROM nav_history GROUP BY 1, 2
