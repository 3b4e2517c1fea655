-- Newest valid row per investor.
WITH v AS (
  SELECT * FROM investor_updates
  WHERE seq IS NOT NULL AND investor_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL
    AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
)
SELECT investor_id, arg_max(name, seq) AS name, arg_max(city, seq) AS city, max(seq) AS seq FROM v GROUP BY 1
