-- Trading days between a portfolio's first and last stored day with no NAV row.
WITH spans AS (SELECT investor_id, portfolio_id, min(as_of) AS lo, max(as_of) AS hi FROM nav_history GROUP BY 1, 2),
days AS (
  SELECT investor_id, portfolio_id, CAST(d AS DATE) AS as_of
  FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT d.investor_id, d.portfolio_id, d.as_of FROM days d
WHERE isodow(d.as_of) <= 5
  AND month(d.as_of) * 100 + day(d.as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
  AND NOT EXISTS (SELECT 1 FROM nav_history h
                  WHERE h.investor_id = d.investor_id AND h.portfolio_id = d.portfolio_id AND h.as_of = d.as_of)
