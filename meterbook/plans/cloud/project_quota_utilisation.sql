-- Daily vCPU use of 2016 against the quota, per non-personal home project with a quota.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), p AS (
  SELECT id, display_name, quota_vcpus FROM cloud_project WHERE NOT personal AND lower(organisation) LIKE '%northgate%' AND quota_vcpus > 0
), used AS (
  SELECT days.day, i.project_id, sum(i.vcpus) AS vcpus
  FROM days JOIN vm_instance i ON (i.created < days.day + INTERVAL 1 DAY AND (i.deleted > days.day + INTERVAL 1 DAY OR i.active))
    OR (i.created < days.day AND days.day < i.deleted AND i.deleted < days.day + INTERVAL 1 DAY)
  GROUP BY 1, 2
), daily AS (
  SELECT p.*, coalesce(u.vcpus, 0) AS vcpus FROM p CROSS JOIN days LEFT JOIN used u ON u.project_id = p.id AND u.day = days.day
)
SELECT id AS project_id, display_name, quota_vcpus, CAST(max(vcpus) AS BIGINT) AS peak_vcpus, CAST(sum(vcpus) AS DOUBLE) / 366.0::DOUBLE AS mean_vcpus,
  CAST(count(*) FILTER (WHERE vcpus = 0) AS BIGINT) AS idle_days, CAST(count(*) FILTER (WHERE vcpus > quota_vcpus) AS BIGINT) AS days_over_quota
FROM daily GROUP BY 1, 2, 3
