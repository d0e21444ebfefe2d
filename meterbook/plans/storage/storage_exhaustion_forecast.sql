-- Growth of storage use over 365 days by least squares, and days until the capacity is reached.
WITH used AS (
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2014-06-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT collection_id, storage_product_id, extraction_date, used_capacity, allocated_capacity FROM storage_reading
  WHERE storage_product_id IN (1, 4, 10, 23, 24)
), latest AS (
  SELECT days.day, r.collection_id, r.storage_product_id, max(r.extraction_date) AS extraction_date
  FROM days JOIN r ON r.extraction_date <= days.day GROUP BY 1, 2, 3
), inforce AS (
  SELECT l.day, r.* FROM latest l JOIN r USING (collection_id, storage_product_id, extraction_date)
), classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class
), s AS (
  SELECT day, CASE WHEN storage_product_id = 1 THEN 'computational' WHEN storage_product_id IN (4, 23, 24) THEN 'market'
            WHEN storage_product_id = 10 THEN 'vault' END AS product_class, sum(used_capacity) AS used FROM inforce GROUP BY 1, 2
)
SELECT days.day, classes.product_class, CAST(coalesce(s.used, 0) AS DECIMAL(25,2)) AS used
FROM days CROSS JOIN classes LEFT JOIN s ON s.day = days.day AND s.product_class = classes.product_class
), capacity AS (
WITH classes AS (SELECT unnest(['computational', 'market', 'vault']) AS product_class),
s AS (SELECT CASE WHEN product_id = 1 THEN 'computational' WHEN product_id IN (4, 23, 24) THEN 'market'
            WHEN product_id = 10 THEN 'vault' END AS product_class, sum(capacity) AS c FROM storage_product GROUP BY 1)
SELECT DATE '2017-01-01' AS day, classes.product_class, CAST(coalesce(s.c, 0) * 1000 AS DECIMAL(28,2)) AS capacity
FROM classes LEFT JOIN s USING (product_class)
), n AS (
  SELECT product_class, used, date_diff('day', DATE '2016-01-02', day) AS x FROM used WHERE day >= DATE '2016-01-02'
), trend AS (
  SELECT product_class, max(used) FILTER (WHERE x = 364) AS used, CAST(sum(used * (2 * x - 364)) AS DOUBLE) * 6.0::DOUBLE / 48626760.0::DOUBLE AS growth_per_day
  FROM n GROUP BY 1
)
SELECT c.product_class, c.capacity, t.used, t.growth_per_day,
  CASE WHEN t.used >= c.capacity THEN 0 WHEN t.growth_per_day > 0 THEN CAST(c.capacity - t.used AS DOUBLE) / t.growth_per_day END AS days_left
FROM capacity c JOIN trend t USING (product_class)
