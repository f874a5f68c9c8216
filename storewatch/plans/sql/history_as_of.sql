-- Rows of the snapshot in force at 2026-01-20 12:00:00 per region and feed.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
f AS (SELECT region, feed, max(cut_off) AS c FROM h
      WHERE cut_off <= TIMESTAMP '2026-01-20 12:00:00' GROUP BY 1, 2)
SELECT h.store_code, h.warehouse_code, h.feed, h.trx_ts, h.server_ts, h.lag_minutes,
       h.cut_off, h.region
FROM h JOIN f ON h.region = f.region AND h.feed = f.feed AND h.cut_off = f.c
