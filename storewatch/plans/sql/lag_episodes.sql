-- Runs of consecutive snapshots in which a store-warehouse pair lags.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
snaps AS (SELECT region, feed, cut_off,
                 row_number() OVER (PARTITION BY region, feed ORDER BY cut_off) AS seq
          FROM (SELECT DISTINCT region, feed, cut_off FROM h)),
p AS (SELECT region, feed, store_code, warehouse_code, cut_off, max(lag_minutes) AS ml
      FROM h GROUP BY ALL),
q AS (SELECT p.*, s.seq - row_number() OVER (PARTITION BY p.region, p.feed, p.store_code,
                                               p.warehouse_code ORDER BY s.seq) AS grp
      FROM p JOIN snaps s USING (region, feed, cut_off))
SELECT region, feed, store_code, warehouse_code, min(cut_off) AS started, max(cut_off) AS ended,
       CAST(count(*) AS INTEGER) AS snapshots, max(ml) AS max_lag
FROM q GROUP BY region, feed, store_code, warehouse_code, grp
