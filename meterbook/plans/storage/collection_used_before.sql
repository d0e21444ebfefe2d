-- Per collection, used capacity of its latest home-product readings before 2017-01-01; positive totals only.
WITH r AS (
  SELECT * FROM storage_reading WHERE storage_product_id IN (1, 4, 10, 23, 24) AND extraction_date < DATE '2017-01-01'
), latest AS (
  SELECT collection_id, storage_product_id, max(extraction_date) AS extraction_date FROM r GROUP BY 1, 2
)
SELECT collection_id, CAST(sum(used_capacity) AS DECIMAL(25,2)) AS used
FROM r JOIN latest USING (collection_id, storage_product_id, extraction_date)
GROUP BY collection_id HAVING sum(used_capacity) > 0
