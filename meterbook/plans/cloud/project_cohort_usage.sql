-- Usage over 2013-01-01 <= t < 2017-01-01 of projects whose display name matches genome or virus
-- in any case, with quotas; open lifetimes run until 2017-01-01.
WITH p AS (
  SELECT id, display_name, quota_instances, quota_vcpus FROM cloud_project
  WHERE regexp_matches(display_name, 'genome|virus', 'i')
), u AS (
  SELECT project_id, count(*) AS instances, sum(vcpus) AS vcpus,
    round(sum(CAST(vcpus AS HUGEINT) * date_diff('microsecond', greatest(created, TIMESTAMP '2013-01-01'),
          least(coalesce(deleted, TIMESTAMP '2017-01-01'), TIMESTAMP '2017-01-01'))) / 3600000000.0) AS vcpu_hours
  FROM vm_instance
  WHERE created < TIMESTAMP '2017-01-01' AND (deleted IS NULL OR deleted > TIMESTAMP '2013-01-01')
  GROUP BY project_id
)
SELECT p.id AS project_id, p.display_name,
  CAST(coalesce(u.instances, 0) AS BIGINT) AS instances, CAST(coalesce(u.vcpus, 0) AS BIGINT) AS vcpus,
  CAST(coalesce(u.vcpu_hours, 0) AS BIGINT) AS vcpu_hours, p.quota_instances, p.quota_vcpus
FROM p LEFT JOIN u ON u.project_id = p.id
