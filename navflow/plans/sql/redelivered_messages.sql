-- Seqs delivered on more than one row, per feed.
SELECT 'ticks' AS source, seq, count(*) AS copies FROM ticks GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'tick_messages', seq, count(*) FROM tick_messages GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'valuation_messages', seq, count(*) FROM valuation_messages GROUP BY seq HAVING count(*) > 1
