-- Investor-days on which every ticker of the investor has a trading-day price.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), p AS (SELECT DISTINCT as_of, ticker FROM t),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
n AS (SELECT investor_id, count(*) AS n FROM r GROUP BY investor_id),
c AS (SELECT r.investor_id, p.as_of, count(*) AS n FROM r JOIN p ON p.ticker = r.ticker GROUP BY 1, 2)
SELECT c.investor_id, c.as_of, CAST(n.n AS INTEGER) AS n_tickers
FROM c JOIN n ON n.investor_id = c.investor_id WHERE c.n = n.n
