-- Every statistic of every portfolio in one row, with yearly and monthly lists.
WITH ov AS (
  SELECT investor_id, portfolio_id,
    struct_pack(max_change := max(daily_change), min_change := min(daily_change),
                max_change_pct := max(daily_change_pct), min_change_pct := min(daily_change_pct)) AS overall,
    avg(CAST(nav_per_share AS DOUBLE)) AS mean_nav,
    stddev_samp(CAST(nav_per_share AS DOUBLE)) AS stddev_nav,
    avg(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(nav_per_share AS DOUBLE) END) AS period_mean_nav,
    stddev_samp(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(nav_per_share AS DOUBLE) END) AS period_stddev_nav
  FROM nav_history GROUP BY 1, 2
), yr AS (
  SELECT investor_id, portfolio_id, CAST(year(as_of) AS INTEGER) AS year,
    max(daily_change) AS max_change, min(daily_change) AS min_change,
    max(daily_change_pct) AS max_change_pct, min(daily_change_pct) AS min_change_pct
  FROM nav_history GROUP BY 1, 2, 3
), yl AS (
  SELECT investor_id, portfolio_id,
    list(struct_pack(year := year, max_change := max_change, min_change := min_change,
                     max_change_pct := max_change_pct, min_change_pct := min_change_pct) ORDER BY year) AS yearly
  FROM yr GROUP BY 1, 2
), mo AS (
  SELECT investor_id, portfolio_id, CAST(date_trunc('month', as_of) AS DATE) AS month,
    avg(CAST(nav_per_share AS DOUBLE)) AS avg_nav
  FROM nav_history GROUP BY 1, 2, 3
), ml AS (
  SELECT investor_id, portfolio_id, list(struct_pack(month := month, avg_nav := avg_nav) ORDER BY month DESC) AS monthly
  FROM mo GROUP BY 1, 2
)
SELECT ov.investor_id, ov.portfolio_id, overall, yearly, mean_nav, stddev_nav, period_mean_nav, period_stddev_nav, monthly
FROM ov JOIN yl ON yl.investor_id = ov.investor_id AND yl.portfolio_id = ov.portfolio_id
JOIN ml ON ml.investor_id = ov.investor_id AND ml.portfolio_id = ov.portfolio_id
