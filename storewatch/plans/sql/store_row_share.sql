-- The twenty stores with most history rows and their share of all rows.
WITH c AS (SELECT store_code, count(*) AS row_count FROM lag_history GROUP BY 1),
t AS (SELECT count(*) AS n FROM lag_history)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, store_code) AS INTEGER) AS rank,
       store_code, row_count, row_count / n AS share
FROM c, t
QUALIFY rank <= 20
