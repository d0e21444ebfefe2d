-- Contacts, dominant research code and quotas of non-personal home projects with an instance quota.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id DESC) AS rn
    FROM allocation_revision WHERE project_id IS NOT NULL AND project_id <> '') WHERE rn = 1
)
SELECT p.id AS project_id, p.display_name, l.chief_investigator, l.contact_email,
  CASE
    WHEN for_percentage_1 IS NULL OR for_percentage_2 IS NULL OR for_percentage_3 IS NULL THEN field_of_research_1
    WHEN for_percentage_2 >= for_percentage_1 AND for_percentage_2 >= for_percentage_3 THEN field_of_research_2
    WHEN for_percentage_3 >= for_percentage_1 AND for_percentage_3 >= for_percentage_2 THEN field_of_research_3
    ELSE field_of_research_1 END AS for_code,
  p.quota_instances, p.quota_vcpus, p.quota_memory
FROM cloud_project p JOIN latest l ON l.project_id = p.id
WHERE NOT p.personal AND lower(p.organisation) LIKE '%northgate%' AND p.quota_instances > 0 AND l.contact_email IS NOT NULL
