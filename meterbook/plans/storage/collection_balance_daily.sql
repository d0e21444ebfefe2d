-- Running ledger balance per collection, product and day, 2014-06-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), keys AS (SELECT DISTINCT collection_id, storage_product_id FROM storage_ledger
), led AS (SELECT collection_id, storage_product_id, coalesce(creation_date, DATE '2014-11-14') AS d, size FROM storage_ledger
), s AS (
  SELECT days.day, led.collection_id, led.storage_product_id, sum(led.size) AS balance
  FROM days JOIN led ON led.d <= days.day GROUP BY 1, 2, 3
)
SELECT k.collection_id, k.storage_product_id, days.day, CAST(coalesce(s.balance, 0) AS DECIMAL(25,2)) AS balance
FROM keys k CROSS JOIN days
LEFT JOIN s ON s.day = days.day AND s.collection_id = k.collection_id AND s.storage_product_id = k.storage_product_id
