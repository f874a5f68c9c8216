-- Stores whose tills and kiosks both failed on the same day, with their programs.
WITH p AS (SELECT region, regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_code,
                  CAST(loaded_at AS DATE) AS day, list_sort(list(DISTINCT program)) AS pos_programs
           FROM pos_versions WHERE loaded_at IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT region, regexp_replace(store_code, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS store_code,
             CAST(loaded_at AS DATE) AS day, list_sort(list(DISTINCT program)) AS kiosk_programs
      FROM kiosk_versions WHERE loaded_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.region, p.store_code, p.day, p.pos_programs, k.kiosk_programs
FROM p JOIN k USING (region, store_code, day)
