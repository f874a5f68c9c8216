-- Snapshots whose distinct lagging stores stand out against the previous 28 snapshots.
WITH h AS (SELECT region, upper(regexp_replace(feed, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS feed, store_code, cut_off FROM lag_history WHERE cut_off IS NOT NULL),
p AS (SELECT region, feed, cut_off, count(DISTINCT store_code) AS stores, count(*) AS row_count
      FROM h GROUP BY 1, 2, 3),
w AS (SELECT *, count(stores) OVER win AS baseline_n, avg(stores) OVER win AS baseline_mean,
             stddev_samp(stores) OVER win AS baseline_std
      FROM p
      WINDOW win AS (PARTITION BY region, feed ORDER BY cut_off
                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, (stores - baseline_mean) / greatest(coalesce(baseline_std, 0), 1) AS z_score
      FROM w)
SELECT region, feed, cut_off, stores, row_count, baseline_n, baseline_mean, baseline_std,
       z_score,
       coalesce(baseline_n >= 7 AND stores - baseline_mean >= 3 AND z_score >= 3, false)
         AS flagged
FROM z
