-- Instances created since 2016-12-31 00:00; stale when none.
SELECT TIMESTAMP '2016-12-31 00:00:00' AS since, CAST(count(*) FILTER (WHERE created >= TIMESTAMP '2016-12-31') AS BIGINT) AS new_instances,
       count(*) FILTER (WHERE created >= TIMESTAMP '2016-12-31') = 0 AS stale
FROM vm_instance
