-- Per project, instance lifetimes clipped to 2013-01-01 <= t < 2017-01-01 as text in creation order.
SELECT project_id, CAST(count(*) AS BIGINT) AS instances,
  string_agg(strftime(greatest(created, TIMESTAMP '2013-01-01'), '%Y-%m-%d %H:%M:%S') || ' - ' ||
             strftime(least(coalesce(deleted, TIMESTAMP '2017-01-01'), TIMESTAMP '2017-01-01'), '%Y-%m-%d %H:%M:%S'),
             ', ' ORDER BY created, id) AS spans
FROM vm_instance
WHERE project_id IS NOT NULL AND created < TIMESTAMP '2017-01-01'
  AND (deleted IS NULL OR deleted >= TIMESTAMP '2013-01-01')
GROUP BY project_id
