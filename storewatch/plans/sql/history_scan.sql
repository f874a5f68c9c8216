-- MSTRAN history (any case) with cut-offs in [2026-01-05, 2026-01-12).
SELECT region, store_code, warehouse_code, feed, lag_minutes, cut_off
FROM lag_history
WHERE lower(feed) = 'mstran' AND cut_off >= TIMESTAMP '2026-01-05 00:00:00'
  AND cut_off < TIMESTAMP '2026-01-12 00:00:00'
