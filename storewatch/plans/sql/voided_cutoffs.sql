-- Snapshots voided by failed transaction-lag polls, their stored rows and the retry.
WITH c AS (SELECT DISTINCT capture_id, report, region, cut_off, error FROM captures
           WHERE report IN ('MTRAN', 'MSTRAN') AND cut_off IS NOT NULL),
v AS (SELECT region, cut_off, list_sort(list(DISTINCT report)) AS failed_reports
      FROM c WHERE error IS NOT NULL GROUP BY 1, 2)
SELECT v.region, v.cut_off, v.failed_reports,
       (SELECT count(*) FROM lag_history h
        WHERE h.region = v.region AND h.cut_off = v.cut_off) AS history_rows,
       (SELECT min(c2.cut_off) FROM c c2
        WHERE c2.region = v.region AND c2.cut_off > v.cut_off) AS retry_cut_off
FROM v
