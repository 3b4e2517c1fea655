-- Each portfolio's history with its 1-based date position.
SELECT investor_id, portfolio_id, as_of, nav_per_share, daily_change, daily_change_pct,
       CAST(row_number() OVER (PARTITION BY investor_id, portfolio_id ORDER BY as_of) AS INTEGER) AS position
FROM nav_history
