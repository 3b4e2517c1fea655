-- Distinct links whose investor and portfolio both have a valid feed row.
WITH vi AS (
  SELECT DISTINCT investor_id FROM investor_updates
  WHERE seq IS NOT NULL AND investor_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL
    AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
), vp AS (
  SELECT DISTINCT portfolio_id FROM portfolio_updates
  WHERE seq IS NOT NULL AND portfolio_id IS NOT NULL AND name IS NOT NULL AND cumulative IS NOT NULL AND updated_at IS NOT NULL
    AND length(portfolio_id) <= 10 AND length(name) <= 100
)
SELECT DISTINCT l.investor_id, l.portfolio_id FROM portfolio_links l
WHERE l.investor_id IN (SELECT investor_id FROM vi) AND l.portfolio_id IN (SELECT portfolio_id FROM vp)
