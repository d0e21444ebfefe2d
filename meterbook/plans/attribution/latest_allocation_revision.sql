-- The revision in force per project: latest modified_time (NULL lowest), ties to the greater id.
SELECT project_id, id, parent_request_id, project_name, contact_email, chief_investigator, submit_date,
       modified_time, end_date, field_of_research_1, field_of_research_2, field_of_research_3,
       for_percentage_1, for_percentage_2, for_percentage_3
FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id DESC) AS rn
  FROM allocation_revision WHERE project_id IS NOT NULL AND project_id <> '')
WHERE rn = 1
