-- All-clear markers per region, device and day.
SELECT region, device, CAST(loaded_at AS DATE) AS day, count(*) AS markers,
       count(*) FILTER (WHERE lower(status) = 'done') AS done_markers,
       count(*) FILTER (WHERE lower(status) = 'aman') AS aman_markers,
       min(loaded_at) AS first_at, max(loaded_at) AS last_at
FROM check_markers GROUP BY 1, 2, 3
