-- Ledger balance per day and product class, 2014-06-01 <= day < 2017-01-01; undated entries count from 2014-11-14.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class
), led AS (
  SELECT CASE WHEN storage_product_id = 1 THEN 'computational' WHEN storage_product_id IN (4, 23, 24) THEN 'market'
            WHEN storage_product_id = 10 THEN 'vault' END AS product_class, coalesce(creation_date, DATE '2014-11-14') AS d, size FROM storage_ledger
)
SELECT days.day, classes.product_class,
  CAST(coalesce((SELECT sum(size) FROM led WHERE led.product_class = classes.product_class AND led.d <= days.day), 0)
       AS DECIMAL(25,2)) AS allocated
FROM days, classes
