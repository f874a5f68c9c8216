-- Hourly polls (07 to 20) each region and report missed per day; failed polls miss.
WITH d AS (SELECT region, report, CAST(captured_at AS DATE) AS day,
                  list(DISTINCT hour(captured_at)) FILTER (WHERE error IS NULL) AS hours
           FROM captures GROUP BY 1, 2, 3)
SELECT region, report, day,
       CAST(len(list_filter(range(7, 21), lambda h: list_contains(coalesce(hours, []), h))) AS INTEGER)
         AS covered,
       list_filter(range(7, 21), lambda h: NOT list_contains(coalesce(hours, []), h))::INTEGER[]
         AS missing_hours
FROM d
