-- Every trading day between the earliest and the latest tick date.
WITH span AS (SELECT min(as_of) AS lo, max(as_of) AS hi FROM ticks),
days AS (SELECT CAST(d AS DATE) AS as_of FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT as_of FROM days
WHERE isodow(as_of) <= 5
  AND month(as_of) * 100 + day(as_of) NOT IN (101, 106, 325, 501, 815, 1028, 1225, 1226)
