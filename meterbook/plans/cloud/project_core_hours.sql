-- vCPU-hours per allocated home project over 2013-01-01 <= t < 2017-01-01; open lifetimes run
-- until 2017-01-01; rounded half away from zero per project; positive only.
WITH p AS (
  SELECT id, display_name FROM cloud_project
  WHERE lower(organisation) LIKE '%northgate%' AND id IN (SELECT project_id FROM allocation_revision)
), h AS (
  SELECT i.project_id, CAST(round(sum(CAST(i.vcpus AS HUGEINT) * date_diff('microsecond',
           greatest(i.created, TIMESTAMP '2013-01-01'),
           least(coalesce(i.deleted, TIMESTAMP '2017-01-01'), TIMESTAMP '2017-01-01'))) / 3600000000.0) AS BIGINT) AS vcpu_hours
  FROM vm_instance i
  WHERE i.project_id IN (SELECT id FROM p)
    AND i.created < TIMESTAMP '2017-01-01' AND (i.deleted IS NULL OR i.deleted > TIMESTAMP '2013-01-01')
  GROUP BY i.project_id
)
SELECT h.project_id, p.display_name, h.vcpu_hours FROM h JOIN p ON p.id = h.project_id WHERE h.vcpu_hours > 0
