-- Till and kiosk rows loaded on the calendar day of 2026-01-30 12:00:00.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions)
SELECT device, region, store_code, program, version, status, loaded_at FROM v
WHERE CAST(loaded_at AS DATE) = DATE '2026-01-30'
