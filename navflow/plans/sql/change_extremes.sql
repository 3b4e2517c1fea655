-- All-time extremes of daily change and percent per portfolio.
SELECT investor_id, portfolio_id, max(daily_change) AS max_change, min(daily_change) AS min_change,
       max(daily_change_pct) AS max_change_pct, min(daily_change_pct) AS min_change_pct
FROM nav_history GROUP BY 1, 2
