-- Captures that arrived after a newer capture of the same region and report.
WITH c AS (SELECT DISTINCT capture_id, region, report, captured_at FROM captures)
SELECT a.capture_id, a.region, a.report, a.captured_at, count(*) AS overtaken_by,
       max(date_diff('second', a.captured_at, b.captured_at)) AS max_lead_seconds
FROM c a JOIN c b ON a.region = b.region AND a.report = b.report
     AND b.capture_id < a.capture_id AND b.captured_at > a.captured_at
GROUP BY 1, 2, 3, 4
