-- Feeds held by each stored (region, cut_off) snapshot.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
g AS (SELECT region, cut_off, list_sort(list(DISTINCT feed)) AS feeds, count(*) AS row_count
      FROM h GROUP BY 1, 2)
SELECT region, cut_off, feeds, row_count,
       list_contains(feeds, 'MTRAN') AND list_contains(feeds, 'MSTRAN') AS has_both
FROM g
