-- Newest valid row per portfolio.
WITH v AS (
  SELECT * FROM portfolio_updates
  WHERE seq IS NOT NULL AND portfolio_id IS NOT NULL AND name IS NOT NULL AND cumulative IS NOT NULL AND updated_at IS NOT NULL
    AND length(portfolio_id) <= 10 AND length(name) <= 100
)
SELECT portfolio_id, arg_max(name, seq) AS name, arg_max(cumulative, seq) AS cumulative, max(seq) AS seq FROM v GROUP BY 1
