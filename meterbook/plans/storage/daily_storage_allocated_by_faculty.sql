-- Ledger balance per day, product group and faculty of the entry's request (another institution: external).
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), grid AS (
  SELECT g.product_group, f.faculty FROM (SELECT unnest(['all', 'computational', 'market', 'vault']) AS product_group) g,
    (SELECT unnest(['external', 'ABP', 'FBE', 'FoA', 'MGSE', 'MSE', 'MLS', 'MDHS', 'FoS', 'VAS', 'VCAMCM', 'services', 'unknown']) AS faculty) f
), req AS (
  SELECT request_id, arg_min(institution_id, collection_id) AS institution_id, arg_min(suborg_id, collection_id) AS suborg_id
  FROM storage_collection WHERE request_id IS NOT NULL GROUP BY request_id
), led AS (
  SELECT coalesce(l.creation_date, DATE '2014-11-14') AS d, l.size, l.storage_product_id,
    CASE WHEN req.institution_id IS NOT NULL AND req.institution_id <> 2 THEN 'external'
         ELSE coalesce(CASE req.suborg_id WHEN 1 THEN 'ABP' WHEN 2 THEN 'FBE' WHEN 3 THEN 'FoA' WHEN 4 THEN 'MGSE' WHEN 5 THEN 'MSE'
      WHEN 6 THEN 'MLS' WHEN 7 THEN 'MDHS' WHEN 8 THEN 'FoS' WHEN 9 THEN 'VAS' WHEN 10 THEN 'VCAMCM' WHEN 11 THEN 'services' END, 'unknown') END AS faculty
  FROM storage_ledger l LEFT JOIN req ON req.request_id = l.application_id
  WHERE l.storage_product_id IN (1, 4, 10, 23, 24)
), g AS (
  SELECT led.d, led.size, led.faculty, g.product_group
  FROM led, (SELECT unnest(['all', 'computational', 'market', 'vault']) AS product_group) g
  WHERE g.product_group = 'all' OR g.product_group = CASE WHEN led.storage_product_id = 1 THEN 'computational' WHEN led.storage_product_id IN (4, 23, 24) THEN 'market'
            WHEN led.storage_product_id = 10 THEN 'vault' END
), s AS (
  SELECT days.day, g.product_group, g.faculty, sum(g.size) AS allocated FROM days JOIN g ON g.d <= days.day GROUP BY 1, 2, 3
)
SELECT days.day, grid.product_group, grid.faculty, CAST(coalesce(s.allocated, 0) AS DECIMAL(25,2)) AS allocated
FROM days CROSS JOIN grid
LEFT JOIN s ON s.day = days.day AND s.product_group = grid.product_group AND s.faculty = grid.faculty
