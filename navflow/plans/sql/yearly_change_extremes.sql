-- Extremes of daily change and percent per portfolio and calendar year.
SELECT investor_id, portfolio_id, CAST(year(as_of) AS INTEGER) AS year,
       max(daily_change) AS max_change, min(daily_change) AS min_change,
       max(daily_change_pct) AS max_change_pct, min(daily_change_pct) AS min_change_pct
FROM nav_history GROUP BY 1, 2, 3
