-- Rows a 30-day retention at 2026-02-15 00:00:00 would expire and keep.
SELECT TIMESTAMP '2026-02-15 00:00:00' AS as_of,
       TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 30 DAY AS horizon,
       count(*) FILTER (WHERE cut_off < TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 30 DAY)
         AS expired_rows,
       count(*) FILTER (WHERE cut_off >= TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 30 DAY)
         AS kept_rows,
       count(*) FILTER (WHERE cut_off IS NULL) AS null_rows
FROM lag_history
