-- Store-warehouse pairs that started or stopped lagging between consecutive snapshots.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, trx_ts, server_ts, lag_minutes, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
snaps AS (SELECT region, feed, cut_off,
                 row_number() OVER (PARTITION BY region, feed ORDER BY cut_off) AS seq
          FROM (SELECT DISTINCT region, feed, cut_off FROM h)),
pr AS (SELECT DISTINCT h.region, h.feed, h.store_code, h.warehouse_code, s.seq
       FROM h JOIN snaps s USING (region, feed, cut_off)),
cur AS (SELECT s.region, s.feed, s.cut_off, s.seq, p.cut_off AS previous
        FROM snaps s JOIN snaps p ON p.region = s.region AND p.feed = s.feed AND p.seq = s.seq - 1),
now_prev AS (SELECT a.region, a.feed, a.seq,
                    count(*) AS present,
                    count(*) FILTER (WHERE b.seq IS NULL) AS started
             FROM pr a LEFT JOIN pr b ON b.region = a.region AND b.feed = a.feed
                  AND b.seq = a.seq - 1 AND b.store_code = a.store_code
                  AND b.warehouse_code = a.warehouse_code
             GROUP BY 1, 2, 3),
gone AS (SELECT b.region, b.feed, b.seq + 1 AS seq, count(*) AS recovered
         FROM pr b LEFT JOIN pr a ON a.region = b.region AND a.feed = b.feed
              AND a.seq = b.seq + 1 AND a.store_code = b.store_code
              AND a.warehouse_code = b.warehouse_code
         WHERE a.seq IS NULL GROUP BY 1, 2, 3)
SELECT c.region, c.feed, c.cut_off, c.previous,
       coalesce(n.present, 0) AS present, coalesce(n.started, 0) AS started,
       coalesce(g.recovered, 0) AS recovered
FROM cur c
LEFT JOIN now_prev n ON n.region = c.region AND n.feed = c.feed AND n.seq = c.seq
LEFT JOIN gone g ON g.region = c.region AND g.feed = c.feed AND g.seq = c.seq
