-- Instances and vCPUs in use per day and cell over all projects, 2013-01-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
)
SELECT days.day,
       CASE WHEN i.cell_name IS NULL OR i.cell_name = '' THEN 'NULL' ELSE i.cell_name END AS cell_name,
       CAST(COUNT(*) AS BIGINT) AS instances, CAST(SUM(i.vcpus) AS BIGINT) AS vcpus
FROM days JOIN vm_instance i
  ON (i.created < days.day + INTERVAL 1 DAY AND (i.deleted > days.day + INTERVAL 1 DAY OR i.active))
  OR (i.created < days.day AND days.day < i.deleted AND i.deleted < days.day + INTERVAL 1 DAY)
GROUP BY 1, 2
