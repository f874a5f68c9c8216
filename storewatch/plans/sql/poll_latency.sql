-- Minutes from snapshot cut-off to page capture per region, lag report and day.
WITH c AS (SELECT DISTINCT capture_id, report, region, cut_off, captured_at FROM captures
           WHERE report IN ('MTRAN', 'MSTRAN', 'STOCKOL') AND cut_off IS NOT NULL)
SELECT region, report, CAST(cut_off AS DATE) AS day, count(*) AS captures,
       quantile_cont(date_diff('second', cut_off, captured_at), 0.5) / 60.0 AS median_minutes,
       max(date_diff('second', cut_off, captured_at)) / 60.0 AS max_minutes
FROM c GROUP BY 1, 2, 3
