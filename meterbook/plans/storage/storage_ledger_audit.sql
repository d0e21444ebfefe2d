-- Ledger audit per collection and product.
SELECT collection_id, storage_product_id, CAST(count(*) AS BIGINT) AS entries,
  CAST(sum(size) AS DECIMAL(25,2)) AS net_size,
  CAST(coalesce(sum(size) FILTER (WHERE size < 0), 0) AS DECIMAL(25,2)) AS returned,
  CAST(count(*) FILTER (WHERE creation_date IS NULL) AS BIGINT) AS undated,
  min(creation_date) AS first_date, max(creation_date) AS last_date
FROM storage_ledger GROUP BY 1, 2
