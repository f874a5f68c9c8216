-- Streaks of at least six consecutive lagging snapshots per region, feed and store.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
snaps AS (SELECT region, feed, cut_off,
                 row_number() OVER (PARTITION BY region, feed ORDER BY cut_off) AS seq
          FROM (SELECT DISTINCT region, feed, cut_off FROM h)),
last AS (SELECT region, feed, max(seq) AS last_seq FROM snaps GROUP BY 1, 2),
p AS (SELECT DISTINCT h.region, h.feed, h.store_code, h.cut_off, s.seq
      FROM h JOIN snaps s USING (region, feed, cut_off)),
r AS (SELECT *, seq - row_number() OVER (PARTITION BY region, feed, store_code ORDER BY seq)
                AS grp FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY region, feed, store_code, grp ORDER BY seq)
                AS nth FROM r),
s AS (SELECT region, feed, store_code, min(cut_off) AS started,
             min(CASE WHEN nth = 6 THEN cut_off END) AS escalated_at, max(cut_off) AS ended,
             CAST(count(*) AS INTEGER) AS snapshots, max(seq) AS end_seq
      FROM n GROUP BY region, feed, store_code, grp HAVING count(*) >= 6)
SELECT s.region, s.feed, s.store_code, s.started, s.escalated_at, s.ended, s.snapshots,
       s.end_seq = l.last_seq AS open
FROM s JOIN last l USING (region, feed)
