-- History with staged MTRAN rows promoted under cut-off 2026-02-02 07:00:00.
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region FROM lag_history
WHERE NOT coalesce(lower(feed) = 'mtran' AND cut_off = TIMESTAMP '2026-02-02 07:00:00'
                   AND region IN (SELECT region FROM lag_staging WHERE lower(feed) = 'mtran'), false)
UNION ALL
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes,
       TIMESTAMP '2026-02-02 07:00:00' AS cut_off, region
FROM lag_staging WHERE lower(feed) = 'mtran'
