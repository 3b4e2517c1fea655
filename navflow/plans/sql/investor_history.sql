-- Versions of each investor's name and city: valid feed rows that differ from the one before.
WITH v AS (
  SELECT * FROM investor_updates WHERE name IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL
    AND length(investor_id) <= 10 AND length(name) <= 100 AND length(city) <= 100
), l AS (
  SELECT *, lag(name) OVER w AS n, lag(city) OVER w AS c, row_number() OVER w AS r FROM v WINDOW w AS (PARTITION BY investor_id ORDER BY seq)
)
SELECT investor_id, row_number() OVER w AS version, name, city, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM l WHERE r = 1 OR n <> name OR c <> city WINDOW w AS (PARTITION BY investor_id ORDER BY seq)
