-- Device-days with both a DONE all-clear marker and version exception rows.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions),
m AS (SELECT region, device, CAST(loaded_at AS DATE) AS day, count(*) AS markers,
             max(loaded_at) AS last_marker
      FROM check_markers WHERE lower(status) = 'done' GROUP BY 1, 2, 3),
e AS (SELECT region, device, CAST(loaded_at AS DATE) AS day, count(*) AS exception_rows,
             max(loaded_at) AS last_exception
      FROM v GROUP BY 1, 2, 3)
SELECT m.region, m.device, m.day, m.markers, e.exception_rows, m.last_marker, e.last_exception
FROM m JOIN e USING (region, device, day)
