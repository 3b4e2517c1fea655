-- Mean NAV per share per portfolio and month with rows.
SELECT investor_id, portfolio_id, CAST(date_trunc('month', as_of) AS DATE) AS month,
       avg(CAST(nav_per_share AS DOUBLE)) AS avg_nav
FROM nav_history GROUP BY 1, 2, 3
