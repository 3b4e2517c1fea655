-- Ticker-days quoted with at least two distinct prices.
WITH t AS (SELECT DISTINCT seq, as_of, ticker, price FROM ticks)
SELECT as_of, ticker, count(*) AS n_ticks, count(DISTINCT price) AS n_prices,
       arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price
FROM t GROUP BY 1, 2 HAVING count(DISTINCT price) >= 2
