-- Kiosks flipping between ONLINE and OFFLINE from one load time to the next, per week.
WITH k AS (SELECT region, store_code, loaded_at,
                  upper(regexp_replace(connection, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS conn
           FROM kiosk_versions WHERE loaded_at IS NOT NULL),
s AS (SELECT region, store_code, loaded_at, max(CAST(conn = 'OFFLINE' AS INTEGER)) AS offline
      FROM k WHERE conn IN ('ONLINE', 'OFFLINE') GROUP BY 1, 2, 3),
f AS (SELECT *, coalesce(CAST(lag(offline) OVER (PARTITION BY region, store_code
                                                 ORDER BY loaded_at) <> offline AS INTEGER), 0)
                AS flip
      FROM s)
SELECT region, store_code, CAST(date_trunc('week', loaded_at) AS DATE) AS week,
       sum(flip)::BIGINT AS flips, count(*) AS loads, sum(offline)::BIGINT AS offline_loads
FROM f GROUP BY 1, 2, 3 HAVING sum(flip) > 0
