-- The five-section statistics report of every portfolio, one row per line.
WITH nav AS (SELECT * FROM nav_history),
rows AS (
  SELECT investor_id, portfolio_id, as_of, nav_per_share, daily_change, daily_change_pct FROM nav
),
-- Two-place text of an exact two-place decimal.
ext AS (
  SELECT investor_id, portfolio_id, NULL::INTEGER AS year,
         max(daily_change) AS mx, min(daily_change) AS mn, max(daily_change_pct) AS mxp, min(daily_change_pct) AS mnp
  FROM rows GROUP BY 1, 2
  UNION ALL
  SELECT investor_id, portfolio_id, CAST(year(as_of) AS INTEGER),
         max(daily_change), min(daily_change), max(daily_change_pct), min(daily_change_pct)
  FROM rows GROUP BY 1, 2, 3
),
-- Means: exact sum in cents, half-up to 6 places, then half-even to 2.
sums AS (
  SELECT investor_id, portfolio_id, 'all' AS part, NULL::DATE AS month,
         count(nav_per_share) AS n, CAST(round(sum(nav_per_share) * 100) AS HUGEINT) AS sc,
         stddev_samp(CAST(nav_per_share AS DOUBLE)) AS sd
  FROM rows GROUP BY 1, 2
  UNION ALL
  SELECT investor_id, portfolio_id, 'period', NULL,
         count(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN nav_per_share END),
         CAST(round(coalesce(sum(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN nav_per_share END), 0) * 100) AS HUGEINT),
         stddev_samp(CASE WHEN as_of BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(nav_per_share AS DOUBLE) END)
  FROM rows GROUP BY 1, 2
  UNION ALL
  SELECT investor_id, portfolio_id, 'month', CAST(date_trunc('month', as_of) AS DATE),
         count(nav_per_share), CAST(round(sum(nav_per_share) * 100) AS HUGEINT), NULL
  FROM rows GROUP BY 1, 2, 4
),
means AS (
  SELECT *, CASE WHEN n > 0 THEN sign(sc) * ((2 * abs(sc) * 10000 + n) // (2 * n)) END AS m6 FROM sums
),
means2 AS (
  SELECT *, m6 // 10000 AS q0, m6 % 10000 AS r0 FROM (SELECT *, abs(m6) AS a6 FROM means) t(investor_id, portfolio_id, part, month, n, sc, sd, m6_signed, m6)
),
fm AS (
  SELECT investor_id, portfolio_id, part, month, sd, m6_signed,
         CASE WHEN m6_signed IS NULL THEN 'n/a'
              ELSE (CASE WHEN m6_signed < 0 THEN '-' ELSE '' END) ||
                   CAST(CAST((q0 + CASE WHEN r0 > 5000 OR (r0 = 5000 AND q0 % 2 = 1) THEN 1 ELSE 0 END) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR
         END AS mtext
  FROM means2
),
fmt AS (
  SELECT *, CASE WHEN sd IS NULL THEN 'n/a'
                 ELSE (CASE WHEN sd < 0 AND round_even(CAST(sd AS DECIMAL(38,18)), 2) = 0 THEN '-' ELSE '' END) ||
                      CAST(round_even(CAST(sd AS DECIMAL(38,18)), 2) AS DECIMAL(38,2))::VARCHAR END AS stext
  FROM fm
),
blocks AS (
  SELECT investor_id, portfolio_id, year,
         CASE WHEN year IS NULL THEN '   ' ELSE '     ' END AS pad,
         coalesce(CAST(mx AS VARCHAR), 'n/a') AS a, coalesce(CAST(mn AS VARCHAR), 'n/a') AS b,
         coalesce(CAST(mxp AS VARCHAR) || '%', 'n/a') AS c, coalesce(CAST(mnp AS VARCHAR) || '%', 'n/a') AS d
  FROM ext
),
ports AS (SELECT DISTINCT investor_id, portfolio_id FROM rows),
lines AS (
  SELECT investor_id, portfolio_id, 1 AS s, 0 AS k, 0 AS i, 'OVERALL PORTFOLIO STATISTICS' AS line FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 1, repeat('=', 40) FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 2, '' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 3, '1. Full History Daily Changes:' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 4, pad || 'Max Daily Change: ' || a FROM blocks WHERE year IS NULL
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 5, pad || 'Min Daily Change: ' || b FROM blocks WHERE year IS NULL
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 6, pad || 'Max Daily Change %: ' || c FROM blocks WHERE year IS NULL
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 7, pad || 'Min Daily Change %: ' || d FROM blocks WHERE year IS NULL
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 8, '' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 1, 0, 9, '2. Yearly Daily Changes:' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 0, '   Year ' || year || ':' FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 1, pad || 'Max Daily Change: ' || a FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 2, pad || 'Min Daily Change: ' || b FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 3, pad || 'Max Daily Change %: ' || c FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 4, pad || 'Min Daily Change %: ' || d FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 2, year, 5, '' FROM blocks WHERE year IS NOT NULL
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 0, '3. Evaluation Statistics:' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 1, '   Average NAV per Share: ' || mtext FROM fmt WHERE part = 'all'
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 2, '   Standard Deviation: ' || stext FROM fmt WHERE part = 'all'
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 3, '' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 4, '4. Period (2020-2024) Statistics:' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 5, '   Average NAV per Share: ' || mtext FROM fmt WHERE part = 'period'
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 6, '   Standard Deviation: ' || stext FROM fmt WHERE part = 'period'
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 7, '' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 3, 0, 8, '5. Monthly NAV per Share Averages (Most Recent First):' FROM ports
  UNION ALL SELECT investor_id, portfolio_id, 4, -CAST(strftime(month, '%Y%m') AS INTEGER), 0,
                   '   ' || strftime(month, '%Y-%m-%d') || ': ' || mtext FROM fmt WHERE part = 'month'
)
SELECT investor_id, portfolio_id,
       CAST(row_number() OVER (PARTITION BY investor_id, portfolio_id ORDER BY s, k, i) AS INTEGER) AS line_no, line
FROM lines
