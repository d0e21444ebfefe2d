-- vCPUs in use per day and non-personal home project, 2013-01-01 <= day < 2017-01-01,
-- by testing every instance against every day of the range.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), projects AS (
  SELECT id FROM cloud_project WHERE NOT personal AND lower(organisation) LIKE '%northgate%'
)
SELECT days.day, i.project_id, CAST(SUM(i.vcpus) AS BIGINT) AS vcpus
FROM days JOIN vm_instance i
  ON (i.created < days.day + INTERVAL 1 DAY AND (i.deleted > days.day + INTERVAL 1 DAY OR i.active))
  OR (i.created < days.day AND days.day < i.deleted AND i.deleted < days.day + INTERVAL 1 DAY)
WHERE i.project_id IN (SELECT id FROM projects)
GROUP BY days.day, i.project_id
