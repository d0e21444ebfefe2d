-- Allocated minus used capacity of the latest readings per day and class, 2014-06-01 <= day < 2017-01-01.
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
), classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class
), s AS (
  SELECT day, CASE WHEN storage_product_id = 1 THEN 'computational' WHEN storage_product_id IN (4, 23, 24) THEN 'market'
            WHEN storage_product_id = 10 THEN 'vault' END AS product_class, sum(allocated_capacity - used_capacity) AS headroom FROM inforce GROUP BY 1, 2
)
SELECT days.day, classes.product_class, CAST(coalesce(s.headroom, 0) AS DECIMAL(26,2)) AS headroom
FROM days CROSS JOIN classes LEFT JOIN s ON s.day = days.day AND s.product_class = classes.product_class
