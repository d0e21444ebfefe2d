-- Usage of the last quarter of 2016 by project cohort: names beginning with genome or virus, home
-- projects with climate in the name, and default projects of riverbend accounts.
WITH members AS (
  SELECT 'regex' AS cohort, id AS project_id FROM cloud_project WHERE regexp_matches(display_name, '^(genome|virus)(-|_| )', 'i')
  UNION SELECT 'like', id FROM cloud_project WHERE display_name ILIKE '%climate%' AND organisation ILIKE '%northgate%'
  UNION SELECT 'listed', default_project FROM cloud_account WHERE email ILIKE '%riverbend%' AND default_project IS NOT NULL
), u AS (
  SELECT project_id, count(*) AS instances, sum(vcpus) AS vcpus,
    round(sum(CAST(vcpus AS HUGEINT) * date_diff('microsecond', greatest(created, TIMESTAMP '2016-10-01'),
          least(coalesce(deleted, TIMESTAMP '2017-01-01'), TIMESTAMP '2017-01-01'))) / 3600000000.0) AS vcpu_hours
  FROM vm_instance WHERE created < TIMESTAMP '2017-01-01' AND (deleted IS NULL OR deleted > TIMESTAMP '2016-10-01') GROUP BY project_id
), latest AS (
  SELECT * FROM allocation_revision WHERE project_id <> ''
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id DESC) = 1
)
SELECT m.cohort, m.project_id, p.display_name, CAST(u.instances AS BIGINT) AS instances, CAST(u.vcpus AS BIGINT) AS vcpus,
  CAST(u.vcpu_hours AS BIGINT) AS vcpu_hours, p.quota_vcpus, a.chief_investigator, a.contact_email
FROM members m JOIN u USING (project_id) LEFT JOIN cloud_project p ON p.id = m.project_id LEFT JOIN latest a ON a.project_id = m.project_id
