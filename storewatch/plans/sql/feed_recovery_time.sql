-- Recovered lag episodes per region, feed and day of recovery, with recovery minutes.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, warehouse_code, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
snaps AS (SELECT region, feed, cut_off,
                 row_number() OVER (PARTITION BY region, feed ORDER BY cut_off) AS seq
          FROM (SELECT DISTINCT region, feed, cut_off FROM h)),
p AS (SELECT DISTINCT h.region, h.feed, h.store_code, h.warehouse_code, h.cut_off, s.seq
      FROM h JOIN snaps s USING (region, feed, cut_off)),
r AS (SELECT *, seq - row_number() OVER (PARTITION BY region, feed, store_code, warehouse_code
                                          ORDER BY seq) AS grp FROM p),
e AS (SELECT region, feed, store_code, warehouse_code, min(cut_off) AS started,
             max(seq) AS end_seq
      FROM r GROUP BY region, feed, store_code, warehouse_code, grp),
d AS (SELECT e.region, e.feed, n.cut_off AS recovered_at,
             date_diff('second', e.started, n.cut_off) AS seconds
      FROM e JOIN snaps n ON n.region = e.region AND n.feed = e.feed AND n.seq = e.end_seq + 1)
SELECT region, feed, CAST(recovered_at AS DATE) AS day, count(*) AS recovered_episodes,
       min(seconds) / 60.0 AS min_minutes, avg(seconds) / 60.0 AS avg_minutes,
       max(seconds) / 60.0 AS max_minutes
FROM d GROUP BY 1, 2, 3
