-- Instances per cell and availability zone as stored.
SELECT cell_name, availability_zone, CAST(count(*) AS BIGINT) AS instances, CAST(count(*) FILTER (WHERE deleted IS NULL AND active) AS BIGINT) AS running
FROM vm_instance GROUP BY 1, 2
