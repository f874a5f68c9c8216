-- History rows that contradict their own timestamps, with the sorted names of what is wrong.
SELECT * FROM (
    SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region,
           list_filter([
               CASE WHEN trx_ts > server_ts THEN 'clock_ahead' END,
               CASE WHEN abs(epoch_us(server_ts) - epoch_us(trx_ts) - lag_minutes * 60000000::BIGINT) > 60000000 THEN 'minutes_differ' END,
               CASE WHEN trx_ts IS NULL OR server_ts IS NULL OR lag_minutes IS NULL OR cut_off IS NULL THEN 'missing_value' END,
               CASE WHEN year(trx_ts) = 1900 OR year(server_ts) = 1900 THEN 'placeholder_time' END
           ], lambda i: i IS NOT NULL) AS issues
    FROM lag_history)
WHERE len(issues) > 0
