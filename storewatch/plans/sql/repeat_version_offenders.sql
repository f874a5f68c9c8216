-- Store-program pairs failing on three or more consecutive calendar days.
WITH v AS (SELECT 'pos' AS device, region, store_code, program, version, built_at, status, loaded_at FROM pos_versions UNION ALL SELECT 'kiosk' AS device, region, store_code, program, version, built_at, status, loaded_at FROM kiosk_versions),
d AS (SELECT DISTINCT device, region, store_code, program, CAST(loaded_at AS DATE) AS day
      FROM v WHERE loaded_at IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY device, region, store_code, program
                                               ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT device, region, store_code, program, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY device, region, store_code, program, grp HAVING count(*) >= 3
