-- Validity intervals of each store's reported till address.
WITH t AS (SELECT region, store_code, loaded_at, min(store_ip) AS store_ip
           FROM pos_versions WHERE loaded_at IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, CASE WHEN lag(store_ip) OVER w IS NOT DISTINCT FROM store_ip THEN 0 ELSE 1 END
                AS new_version
      FROM t WINDOW w AS (PARTITION BY region, store_code ORDER BY loaded_at)),
n AS (SELECT *, sum(new_version) OVER (PARTITION BY region, store_code ORDER BY loaded_at
                                       ROWS UNBOUNDED PRECEDING) AS vno FROM c),
s AS (SELECT region, store_code, vno, min(store_ip) AS store_ip, min(loaded_at) AS valid_from
      FROM n GROUP BY 1, 2, 3)
SELECT region, store_code, store_ip, valid_from,
       lead(valid_from) OVER (PARTITION BY region, store_code ORDER BY valid_from) AS valid_to
FROM s
