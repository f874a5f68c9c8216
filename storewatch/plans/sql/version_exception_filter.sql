-- Till and kiosk rows with the not-OK verdict, all regions and programs.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions)
SELECT device, region, store_code, program, version, built_at, status, loaded_at FROM v
WHERE upper(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'TIDAK OK'
