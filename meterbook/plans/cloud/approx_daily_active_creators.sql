-- Distinct creators per day and cell with an instance touched that day, 2013-2016 (exact counts).
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
)
SELECT days.day, CASE WHEN i.cell_name IS NULL OR i.cell_name = '' THEN 'NULL' ELSE i.cell_name END AS cell_name,
  CAST(count(DISTINCT i.created_by) AS BIGINT) AS users
FROM days JOIN vm_instance i ON (i.deleted BETWEEN days.day AND days.day + INTERVAL 1 DAY)
    OR (i.created BETWEEN days.day AND days.day + INTERVAL 1 DAY)
    OR (i.created < days.day AND (i.active OR i.deleted > days.day + INTERVAL 1 DAY))
WHERE i.created_by IS NOT NULL
GROUP BY 1, 2
