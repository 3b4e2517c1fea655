-- The stored NAV history, every row once.
SELECT investor_id, portfolio_id, as_of, nav_per_share, daily_change, daily_change_pct FROM nav_history
