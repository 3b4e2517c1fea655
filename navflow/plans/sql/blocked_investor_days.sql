-- Investor-days with ticks on which some required ticker has no price.
WITH t AS (
  SELECT * FROM ticks WHERE isodow(as_of) <= 5
    AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
), days AS (SELECT DISTINCT as_of FROM t),
p AS (SELECT DISTINCT as_of, ticker FROM t),
r AS (SELECT DISTINCT investor_id, ticker FROM holdings),
m AS (
  SELECT r.investor_id, d.as_of, r.ticker FROM r CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.as_of = d.as_of AND p.ticker = r.ticker)
)
SELECT investor_id, as_of, list_sort(list(ticker)) AS missing, CAST(count(*) AS INTEGER) AS n_missing
FROM m GROUP BY 1, 2
