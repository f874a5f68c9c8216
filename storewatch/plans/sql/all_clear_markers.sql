-- Markers after one DONE marker per dialog answer, that day's AMAN markers removed.
WITH ac AS (SELECT DISTINCT capture_id, region, captured_at,
                   CASE report WHEN 'POS' THEN 'pos' ELSE 'kiosk' END AS device
            FROM captures
            WHERE report IN ('POS', 'KIOSK') AND error IS NULL AND dialog_text IS NOT NULL),
k AS (SELECT DISTINCT region, device, CAST(captured_at AS DATE) AS day FROM ac)
SELECT device, loaded_at, note, status, region FROM check_markers m
WHERE NOT (coalesce(lower(status) = 'aman', false)
           AND EXISTS (SELECT 1 FROM k WHERE k.region = m.region AND k.device = m.device
                       AND k.day = CAST(m.loaded_at AS DATE)))
UNION ALL
SELECT device, captured_at AS loaded_at, 'AMAN' AS note, 'DONE' AS status, region FROM ac
