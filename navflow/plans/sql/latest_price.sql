-- Highest-seq quote per (as_of, ticker), all days; its exchange may be NULL.
SELECT as_of, ticker, price, exchange, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of, ticker ORDER BY seq DESC) AS rn FROM ticks
) WHERE rn = 1
