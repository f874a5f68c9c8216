-- Version exception rows per device, region, load day and program.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions)
SELECT device, region, CAST(loaded_at AS DATE) AS day, program, count(*) AS row_count,
       count(DISTINCT store_code) AS stores, count(DISTINCT version) AS versions
FROM v GROUP BY 1, 2, 3, 4
