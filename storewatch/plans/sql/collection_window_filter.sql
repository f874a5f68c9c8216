-- Distinct captures taken between 07:00:00 (inclusive) and 17:00:00 (exclusive).
SELECT DISTINCT capture_id, report, region, cut_off, captured_at FROM captures
WHERE CAST(captured_at AS TIME) >= TIME '07:00:00' AND CAST(captured_at AS TIME) < TIME '17:00:00'
