-- Breaches of the dimension key, not-null, length and foreign-key rules.
WITH inv_valid AS (
  SELECT DISTINCT investor_id FROM investor_updates
  WHERE seq IS NOT NULL AND investor_id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL
    AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
), port_valid AS (
  SELECT DISTINCT portfolio_id FROM portfolio_updates
  WHERE seq IS NOT NULL AND portfolio_id IS NOT NULL AND name IS NOT NULL AND cumulative IS NOT NULL AND updated_at IS NOT NULL
    AND length(portfolio_id) <= 10 AND length(name) <= 100
), issues AS (
  SELECT 'investor_updates' AS table_name, investor_id, CAST(NULL AS VARCHAR) AS portfolio_id, 'null_value' AS reason
  FROM investor_updates WHERE seq IS NULL OR investor_id IS NULL OR name IS NULL OR city IS NULL OR updated_at IS NULL
  UNION ALL
  SELECT 'investor_updates', investor_id, NULL, 'too_long' FROM investor_updates
  WHERE coalesce(length(investor_id) > 10, false) OR coalesce(length(name) > 100, false) OR coalesce(length(city) > 100, false)
  UNION ALL
  SELECT 'portfolio_updates', NULL, portfolio_id, 'null_value'
  FROM portfolio_updates WHERE seq IS NULL OR portfolio_id IS NULL OR name IS NULL OR cumulative IS NULL OR updated_at IS NULL
  UNION ALL
  SELECT 'portfolio_updates', NULL, portfolio_id, 'too_long' FROM portfolio_updates
  WHERE coalesce(length(portfolio_id) > 10, false) OR coalesce(length(name) > 100, false)
  UNION ALL
  SELECT 'portfolio_links', investor_id, portfolio_id, 'orphan_investor' FROM portfolio_links
  WHERE investor_id NOT IN (SELECT investor_id FROM inv_valid) OR investor_id IS NULL
  UNION ALL
  SELECT 'portfolio_links', investor_id, portfolio_id, 'orphan_portfolio' FROM portfolio_links
  WHERE portfolio_id NOT IN (SELECT portfolio_id FROM port_valid) OR portfolio_id IS NULL
)
SELECT table_name, investor_id, portfolio_id, reason, count(*) AS n_rows FROM issues GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'portfolio_links', investor_id, portfolio_id, 'duplicate_link', count(*) FROM portfolio_links
GROUP BY 2, 3 HAVING count(*) > 1
