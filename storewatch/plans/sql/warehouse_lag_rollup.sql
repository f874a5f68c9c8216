-- Lagging rows per region, warehouse and day.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL)
SELECT region, warehouse_code, CAST(cut_off AS DATE) AS day, count(*) AS row_count,
       count(DISTINCT store_code) AS stores, list_sort(list(DISTINCT feed)) AS feeds,
       max(lag_minutes) AS max_lag
FROM h GROUP BY 1, 2, 3
