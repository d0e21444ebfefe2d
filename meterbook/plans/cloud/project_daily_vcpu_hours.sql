-- Per day and project, instances that ran and their vCPU-hours; open lifetimes run until 2017-01-01.
WITH days AS (
  SELECT d, d + INTERVAL 1 DAY AS e FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 DAY) t(d)
), i AS (
  SELECT project_id, vcpus, created, coalesce(deleted, TIMESTAMP '2017-01-01') AS until FROM vm_instance
  WHERE project_id IS NOT NULL AND created < coalesce(deleted, TIMESTAMP '2017-01-01')
)
SELECT CAST(d AS DATE) AS day, project_id, CAST(count(*) AS BIGINT) AS instances,
  CAST(sum(vcpus * date_diff('microsecond', greatest(created, d), least(until, e))) AS DOUBLE) / 3600000000.0::DOUBLE AS vcpu_hours
FROM days JOIN i ON i.created < e AND i.until > d GROUP BY 1, 2
