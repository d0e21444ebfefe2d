-- Raw capacity per class in GB, dated 2017-01-01.
WITH classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class),
s AS (SELECT CASE WHEN product_id = 1 THEN 'computational' WHEN product_id IN (4, 23, 24) THEN 'market'
            WHEN product_id = 10 THEN 'vault' END AS product_class, sum(capacity) AS c FROM storage_product GROUP BY 1)
SELECT DATE '2017-01-01' AS day, classes.product_class, CAST(coalesce(s.c, 0) * 1000 AS DECIMAL(28,2)) AS capacity
FROM classes LEFT JOIN s USING (product_class)
