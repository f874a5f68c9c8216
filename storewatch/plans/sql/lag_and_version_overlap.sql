-- Stores lagging on a feed and failing the till check on the same day.
WITH l AS (SELECT region, regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_code,
                  CAST(cut_off AS DATE) AS day, count(DISTINCT cut_off) AS lag_snapshots,
                  max(lag_minutes) AS max_lag
           FROM lag_history WHERE cut_off IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT region, regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_code,
             CAST(loaded_at AS DATE) AS day, list_sort(list(DISTINCT program)) AS programs
      FROM pos_versions WHERE loaded_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.region, l.store_code, l.day, l.lag_snapshots, l.max_lag, p.programs
FROM l JOIN p USING (region, store_code, day)
