-- Ten stores with the most (region, cut_off) snapshots per feed and day.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
s AS (SELECT feed, CAST(cut_off AS DATE) AS day, store_code,
             count(DISTINCT region || '|' || CAST(cut_off AS VARCHAR)) AS hits
      FROM h GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, day ORDER BY hits DESC, store_code) AS rk
      FROM s)
SELECT feed, day, CAST(rk AS INTEGER) AS rank, store_code, hits FROM r WHERE rk <= 10
