-- NAV rows inside the 2020-2024 reporting period.
SELECT investor_id, portfolio_id, as_of, nav_per_share, daily_change, daily_change_pct
FROM nav_history WHERE as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
