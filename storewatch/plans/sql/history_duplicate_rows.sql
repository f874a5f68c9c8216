-- History rows stored two or more times (all eight columns equal, nulls equal).
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region, count(*) AS copies
FROM lag_history GROUP BY ALL HAVING count(*) >= 2
