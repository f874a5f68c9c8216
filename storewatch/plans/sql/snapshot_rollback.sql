-- History without rows at (region, cut_off) of failed MTRAN/MSTRAN polls.
SELECT store_code, warehouse_code, feed, trx_ts, server_ts, lag_minutes, cut_off, region FROM lag_history h
WHERE NOT EXISTS (SELECT 1 FROM captures c
                  WHERE c.report IN ('MTRAN', 'MSTRAN') AND c.error IS NOT NULL
                    AND c.region = h.region AND c.cut_off = h.cut_off)
