-- History kept by a 30-day retention at 2026-02-15 00:00:00.
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region FROM lag_history
WHERE cut_off IS NULL OR cut_off >= TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 30 DAY
