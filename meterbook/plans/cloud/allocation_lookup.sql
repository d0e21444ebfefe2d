-- Quotas of projects whose current allocation names a listed investigator or contact, or whose
-- allocation name is like '%genome%' in any case.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id DESC) AS rn
    FROM allocation_revision WHERE project_id IS NOT NULL AND project_id <> '') WHERE rn = 1
)
SELECT l.project_id, l.project_name, l.chief_investigator, l.contact_email, p.quota_instances, p.quota_vcpus, p.quota_memory
FROM latest l LEFT JOIN cloud_project p ON p.id = l.project_id
WHERE lower(trim(l.chief_investigator)) IN ('noor.nguyen@northgate.example', 'liam.delacroix@northgate.example')
   OR lower(trim(l.contact_email)) IN ('noor.nguyen@northgate.example', 'liam.delacroix@northgate.example')
   OR l.project_name ILIKE '%genome%'
