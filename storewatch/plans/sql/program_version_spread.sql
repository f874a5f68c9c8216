-- Versions still reported per device and program, and the commonest one.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions),
pv AS (SELECT device, program, version, count(*) AS n, min(built_at) AS oldest
       FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY device, program ORDER BY n DESC, version) AS rk
      FROM pv)
SELECT device, program, sum(n)::BIGINT AS row_count, count(*) AS versions,
       max(CASE WHEN rk = 1 THEN version END) AS top_version, max(n) AS top_rows,
       min(oldest) AS oldest_build
FROM r GROUP BY 1, 2
