-- Instances with no deletion time that are not active.
SELECT id, project_id, created_by, cell_name, vcpus, created FROM vm_instance WHERE deleted IS NULL AND NOT active
