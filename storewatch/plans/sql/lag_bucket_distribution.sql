-- History rows per normalised feed and lag bucket (null cut-offs included).
SELECT upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed,
       CASE WHEN lag_minutes IS NULL THEN 'null' WHEN lag_minutes < 60 THEN '<60'
            WHEN lag_minutes < 180 THEN '60-179' WHEN lag_minutes < 720 THEN '180-719'
            WHEN lag_minutes < 1440 THEN '720-1439' ELSE '1440+' END AS bucket,
       count(*) AS row_count
FROM lag_history GROUP BY 1, 2
