-- Stores present in at least half of their region-feed's snapshots.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
t AS (SELECT region, feed, count(DISTINCT cut_off) AS total FROM h GROUP BY 1, 2),
s AS (SELECT region, feed, store_code, count(DISTINCT cut_off) AS hits FROM h GROUP BY 1, 2, 3)
SELECT s.region, s.feed, s.store_code, s.hits, t.total, s.hits / t.total AS share
FROM s JOIN t USING (region, feed)
WHERE s.hits / t.total >= 0.5
