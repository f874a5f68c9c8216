-- Kiosks whose latest exception rows report them offline.
WITH l AS (SELECT region, store_code, max(loaded_at) AS loaded_at FROM kiosk_versions GROUP BY 1, 2),
r AS (SELECT k.* FROM kiosk_versions k JOIN l USING (region, store_code, loaded_at))
SELECT region, store_code, loaded_at, list_sort(list(DISTINCT program)) AS programs
FROM r GROUP BY 1, 2, 3
HAVING bool_or(coalesce(upper(regexp_replace(connection, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'OFFLINE', false))
