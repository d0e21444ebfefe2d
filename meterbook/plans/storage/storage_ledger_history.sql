-- Ledger entries of home products in order of their ids, with the balance after each.
SELECT entry_id, l.collection_id, storage_product_id, c.collection_name, CAST(count(*) OVER w AS BIGINT) AS position, size, creation_date,
  CAST(sum(size) OVER w AS DECIMAL(25,2)) AS balance
FROM storage_ledger l LEFT JOIN storage_collection c ON c.collection_id = l.collection_id
WHERE storage_product_id IN (1, 4, 10, 23, 24)
WINDOW w AS (PARTITION BY l.collection_id, storage_product_id ORDER BY entry_id)
