-- Used capacity in force per collection, product and day from its first reading, 2014-06-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), latest AS (
  SELECT days.day, r.collection_id, r.storage_product_id, max(r.extraction_date) AS extraction_date
  FROM days JOIN storage_reading r ON r.extraction_date <= days.day GROUP BY 1, 2, 3
)
SELECT l.collection_id, l.storage_product_id, l.day, CAST(sum(r.used_capacity) AS DECIMAL(25,2)) AS used
FROM latest l JOIN storage_reading r USING (collection_id, storage_product_id, extraction_date)
GROUP BY 1, 2, 3
