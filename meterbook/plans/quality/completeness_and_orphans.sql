-- Missing values and unlinked rows across the cloud extracts, one row per check.
SELECT 'projects_total' AS check_name, CAST(count(*) AS BIGINT) AS value FROM cloud_project
UNION ALL SELECT 'projects_null_organisation', count(*) FROM cloud_project WHERE organisation IS NULL OR trim(organisation) = ''
UNION ALL SELECT 'projects_without_default_user', count(*) FROM cloud_project p
  WHERE NOT EXISTS (SELECT 1 FROM cloud_account a WHERE a.default_project = p.id)
UNION ALL SELECT 'projects_without_allocation', count(*) FROM cloud_project p
  WHERE NOT EXISTS (SELECT 1 FROM allocation_revision r WHERE r.project_id = p.id)
UNION ALL SELECT 'accounts_null_email', count(*) FROM cloud_account WHERE email IS NULL
UNION ALL SELECT 'instances_null_project', count(*) FROM vm_instance WHERE project_id IS NULL
UNION ALL SELECT 'instances_orphan_project', count(*) FROM vm_instance i
  WHERE project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cloud_project p WHERE p.id = i.project_id)
UNION ALL SELECT 'instances_null_creator', count(*) FROM vm_instance WHERE created_by IS NULL
UNION ALL SELECT 'instances_orphan_creator', count(*) FROM vm_instance i
  WHERE created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cloud_account a WHERE a.id = i.created_by)
UNION ALL SELECT 'instances_reversed', count(*) FROM vm_instance WHERE deleted < created
