-- Daily summary per store of the history rows older than 30 days before 2026-02-15.
SELECT region,
       upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed,
       regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_code,
       CAST(cut_off AS DATE) AS day, count(DISTINCT cut_off) AS snapshots, count(*) AS row_count,
       max(lag_minutes) AS max_lag, avg(lag_minutes) AS avg_lag
FROM lag_history
WHERE cut_off < TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3, 4
