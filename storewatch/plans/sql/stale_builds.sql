-- Failing tills and kiosks whose build is more than 365 days old at load time.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions),
a AS (SELECT device, region, store_code, program, version, built_at, loaded_at,
             CAST(floor(date_diff('second', built_at, loaded_at) / 86400) AS INTEGER) AS age_days
      FROM v WHERE built_at IS NOT NULL)
SELECT * FROM a WHERE age_days > 365
