-- Lag snapshot stamps per region, their text forms and the reports polled under them.
SELECT region, cut_off, strftime(cut_off, '%Y-%m-%d %H:%M:%S') AS stamp,
       strftime(cut_off, '%Y%m%d%H%M%S') AS cut_off_key, CAST(cut_off AS DATE) AS cut_off_day,
       list_sort(list(DISTINCT report)) AS reports
FROM captures
WHERE report IN ('MTRAN', 'MSTRAN', 'STOCKOL') AND cut_off IS NOT NULL
GROUP BY region, cut_off
