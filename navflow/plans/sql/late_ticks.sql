-- Ticks dated before the latest day of any earlier tick in feed order.
WITH t AS (SELECT DISTINCT seq, ticker, as_of FROM ticks),
m AS (SELECT *, max(as_of) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_as_of FROM t)
SELECT seq, ticker, as_of, max_prior_as_of, CAST(datediff('day', as_of, max_prior_as_of) AS INTEGER) AS days_behind
FROM m WHERE as_of < max_prior_as_of
