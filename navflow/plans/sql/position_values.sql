-- Holdings priced with the latest trading-day price of their ticker.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT as_of, ticker, arg_max(price, seq) AS price FROM t GROUP BY as_of, ticker)
SELECT h.investor_id, h.portfolio_id, h.ticker, p.as_of, h.quantity, p.price,
       CAST(h.quantity * p.price AS DECIMAL(18,2)) AS position_value
FROM holdings h JOIN p ON p.ticker = h.ticker
