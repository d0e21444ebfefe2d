-- Unused headroom (allocated minus used) of the latest readings per day, product group and faculty.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT collection_id, storage_product_id, extraction_date, used_capacity, allocated_capacity FROM storage_reading
  WHERE storage_product_id IN (1, 4, 10, 23, 24)
), latest AS (
  SELECT days.day, r.collection_id, r.storage_product_id, max(r.extraction_date) AS extraction_date
  FROM days JOIN r ON r.extraction_date <= days.day GROUP BY 1, 2, 3
), inforce AS (
  SELECT l.day, r.* FROM latest l JOIN r USING (collection_id, storage_product_id, extraction_date)
), grid AS (
  SELECT g.product_group, f.faculty FROM (SELECT unnest(['all', 'computational', 'market', 'vault']) AS product_group) g,
    (SELECT unnest(['external', 'ABP', 'FBE', 'FoA', 'MGSE', 'MSE', 'MLS', 'MDHS', 'FoS', 'VAS', 'VCAMCM', 'services', 'unknown']) AS faculty) f
), fac AS (
  SELECT collection_id, CASE WHEN institution_id = 2 AND request_id IS NOT NULL THEN coalesce(CASE suborg_id WHEN 1 THEN 'ABP' WHEN 2 THEN 'FBE' WHEN 3 THEN 'FoA' WHEN 4 THEN 'MGSE' WHEN 5 THEN 'MSE'
      WHEN 6 THEN 'MLS' WHEN 7 THEN 'MDHS' WHEN 8 THEN 'FoS' WHEN 9 THEN 'VAS' WHEN 10 THEN 'VCAMCM' WHEN 11 THEN 'services' END, 'unknown') END AS faculty
  FROM storage_collection
), s AS (
  SELECT i.day, g.product_group, coalesce(fac.faculty, 'external') AS faculty, sum(i.allocated_capacity - i.used_capacity) AS headroom
  FROM inforce i LEFT JOIN fac USING (collection_id),
       (SELECT unnest(['all', 'computational', 'market', 'vault']) AS product_group) g
  WHERE g.product_group = 'all' OR g.product_group = CASE WHEN i.storage_product_id = 1 THEN 'computational' WHEN i.storage_product_id IN (4, 23, 24) THEN 'market'
            WHEN i.storage_product_id = 10 THEN 'vault' END
  GROUP BY 1, 2, 3
)
SELECT days.day, grid.product_group, grid.faculty, CAST(coalesce(s.headroom, 0) AS DECIMAL(26,2)) AS headroom
FROM days CROSS JOIN grid
LEFT JOIN s ON s.day = days.day AND s.product_group = grid.product_group AND s.faculty = grid.faculty
