-- Projects (not personal trials) linked to their root allocation request by the allocation id in their JSON text.
WITH linked AS (
  SELECT id AS project_id,
    CASE WHEN json_valid(extra) THEN TRY_CAST(json_extract_string(extra, '$.allocation_id') AS BIGINT) END AS allocation_id
  FROM cloud_project WHERE NOT starts_with(display_name, 'pt-')
)
SELECT l.project_id, l.allocation_id, r.id AS request_id, r.project_name
FROM linked l LEFT JOIN allocation_revision r ON r.id = l.allocation_id AND r.parent_request_id IS NULL
WHERE l.allocation_id IS NOT NULL
