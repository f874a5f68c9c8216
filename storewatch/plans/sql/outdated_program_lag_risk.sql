-- Every store on every day that counts, and whether it lagged and had each outdated program.
WITH rows AS (
  SELECT 'pos' AS source, region, store_code, program, loaded_at::DATE AS day FROM pos_versions
  UNION ALL SELECT 'kiosk', region, store_code, program, loaded_at::DATE FROM kiosk_versions
  UNION ALL SELECT 'history', region, store_code, NULL, cut_off::DATE FROM lag_history
), clean AS (
  SELECT DISTINCT source, region, day,
         COLUMNS(['store_code', 'program']).regexp_replace('^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
  FROM rows
), listed AS (
  SELECT source AS device, region, store_code, program, day FROM clean WHERE source <> 'history'
), behind AS (
  SELECT region, store_code, day FROM clean WHERE source = 'history'
), stores AS (
  SELECT region, store_code FROM listed UNION SELECT region, store_code FROM behind
), store_days AS (
  SELECT d.device, d.region, d.day, s.store_code,
         (d.region, s.store_code, d.day) IN (SELECT (region, store_code, day) FROM behind WHERE day IS NOT NULL) AS lags
  FROM (SELECT DISTINCT device, region, day FROM listed
        WHERE (region, day) IN (SELECT (region, day) FROM behind WHERE day IS NOT NULL)) d
  JOIN stores s ON s.region = d.region
), programs AS (
  SELECT DISTINCT p.device, p.region, p.program FROM listed p JOIN store_days USING (device, region, day)
), judged AS (
  SELECT p.region, p.device, p.program, lags, l.store_code IS NOT NULL AS has_it
  FROM programs p JOIN store_days s ON s.device = p.device AND s.region = p.region
  LEFT JOIN listed l ON l.device = p.device AND l.region = p.region AND l.program = p.program
                    AND l.day = s.day AND l.store_code = s.store_code
)
SELECT region, device, program,
       count(*) FILTER (has_it) AS outdated, count(*) FILTER (has_it AND lags) AS outdated_lagging,
       count(*) FILTER (NOT has_it) AS others, count(*) FILTER (NOT has_it AND lags) AS others_lagging,
       CASE WHEN count(*) FILTER (NOT has_it AND lags) > 0
            THEN (count(*) FILTER (has_it AND lags) / count(*) FILTER (has_it))
                 / (count(*) FILTER (NOT has_it AND lags) / count(*) FILTER (NOT has_it)) END AS lift
FROM judged GROUP BY ALL
