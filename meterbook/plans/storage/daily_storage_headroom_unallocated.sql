-- Capacity not yet allocated per day and class: the 2017-01-01 capacity snapshot minus the ledger balance, truncated.
WITH alloc AS (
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
), cap AS (
WITH classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class),
s AS (SELECT CASE WHEN product_id = 1 THEN 'computational' WHEN product_id IN (4, 23, 24) THEN 'market'
            WHEN product_id = 10 THEN 'vault' END AS product_class, sum(capacity) AS c FROM storage_product GROUP BY 1)
SELECT DATE '2017-01-01' AS day, classes.product_class, CAST(coalesce(s.c, 0) * 1000 AS DECIMAL(28,2)) AS capacity
FROM classes LEFT JOIN s USING (product_class)
)
SELECT a.day, a.product_class,
  CASE WHEN c.capacity IS NULL OR a.allocated IS NULL THEN 0 ELSE CAST(trunc(c.capacity - a.allocated) AS BIGINT) END AS unallocated
FROM alloc a LEFT JOIN cap c USING (product_class)
