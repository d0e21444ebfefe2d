-- Used capacity at the 2016-12-31 cut-off for each home product separately, with its label.
WITH r AS (
  SELECT * FROM storage_reading WHERE storage_product_id IN (1, 4, 10, 23, 24) AND extraction_date <= DATE '2016-12-31'
), latest AS (
  SELECT collection_id, storage_product_id, max(extraction_date) AS extraction_date FROM r GROUP BY 1, 2
), s AS (
  SELECT r.storage_product_id, sum(r.used_capacity) AS used FROM r JOIN latest USING (collection_id, storage_product_id, extraction_date)
  GROUP BY 1
)
SELECT CAST(p.product_id AS INTEGER) AS product_id, sp.product_label, CAST(coalesce(s.used, 0) AS DECIMAL(25,2)) AS used
FROM (SELECT unnest([1, 4, 10, 23, 24]) AS product_id) p
LEFT JOIN storage_product sp ON sp.product_id = p.product_id LEFT JOIN s ON s.storage_product_id = p.product_id
