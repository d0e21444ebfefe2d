-- Ledger entries per product and faculty of their request.
WITH r AS (
  SELECT request_id, suborg_id FROM storage_collection QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY collection_id) = 1
)
SELECT storage_product_id, coalesce(CASE WHEN suborg_id BETWEEN 1 AND 11 THEN
    ['ABP', 'FBE', 'FoA', 'MGSE', 'MSE', 'MLS', 'MDHS', 'FoS', 'VAS', 'VCAMCM', 'services'][suborg_id] END, 'External') AS faculty,
  CAST(count(*) AS BIGINT) AS entries, CAST(sum(size) AS DECIMAL(25,2)) AS net_size
FROM storage_ledger l LEFT JOIN r ON r.request_id = l.application_id GROUP BY 1, 2
