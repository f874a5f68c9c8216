-- History with every staged row appended under load time 2026-02-02 07:00:00.
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region FROM lag_history
UNION ALL
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes,
       TIMESTAMP '2026-02-02 07:00:00' AS cut_off, region
FROM lag_staging
