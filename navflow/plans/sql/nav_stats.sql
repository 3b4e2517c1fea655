-- Mean NAV per share and its sample standard deviation per portfolio.
SELECT investor_id, portfolio_id, avg(CAST(nav_per_share AS DOUBLE)) AS mean_nav,
       stddev_samp(CAST(nav_per_share AS DOUBLE)) AS stddev_nav
FROM nav_history GROUP BY 1, 2
