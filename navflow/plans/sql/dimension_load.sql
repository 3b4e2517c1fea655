-- Kept links with the newest valid attributes of both sides.
WITH vi AS (
  SELECT * FROM investor_updates
  WHERE seq IS NOT NULL AND investor_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL
    AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
), vp AS (
  SELECT * FROM portfolio_updates
  WHERE seq IS NOT NULL AND portfolio_id IS NOT NULL AND name IS NOT NULL AND cumulative IS NOT NULL AND updated_at IS NOT NULL
    AND length(portfolio_id) <= 10 AND length(name) <= 100
), i AS (SELECT investor_id, arg_max(name, seq) AS name, arg_max(city, seq) AS city FROM vi GROUP BY 1),
p AS (SELECT portfolio_id, arg_max(name, seq) AS name, arg_max(cumulative, seq) AS cumulative FROM vp GROUP BY 1),
l AS (SELECT DISTINCT investor_id, portfolio_id FROM portfolio_links)
SELECT l.investor_id, l.portfolio_id, i.name AS investor_name, i.city, p.name AS portfolio_name, p.cumulative
FROM l JOIN i ON i.investor_id = l.investor_id JOIN p ON p.portfolio_id = l.portfolio_id
