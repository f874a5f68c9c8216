-- Pairs of stores that share at least three snapshots and half of all theirs.
WITH h AS (SELECT DISTINCT region, cut_off,
                  upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed,
                  regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store
           FROM lag_history WHERE cut_off IS NOT NULL),
n AS (SELECT region, feed, store, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.region, a.feed, a.store AS store_a, b.store AS store_b, count(*) AS shared
      FROM h a JOIN h b ON a.region = b.region AND a.feed = b.feed AND a.cut_off = b.cut_off AND a.store < b.store
      GROUP BY ALL)
SELECT p.region, p.feed, store_a, store_b, shared, x.n + y.n - shared AS either, shared / (x.n + y.n - shared) AS share
FROM p JOIN n x ON p.region = x.region AND p.feed = x.feed AND store_a = x.store
       JOIN n y ON p.region = y.region AND p.feed = y.feed AND store_b = y.store
WHERE shared >= 3 AND shared / (x.n + y.n - shared) >= 0.5
