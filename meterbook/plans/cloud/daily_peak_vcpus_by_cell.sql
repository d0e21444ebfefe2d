-- Per day and cell, the most vCPUs running at one instant and the first such instant, from the
-- level at every midnight and at every start or end.
WITH i AS (
  SELECT coalesce(nullif(cell_name, ''), 'NULL') AS cell_name, vcpus, created, deleted FROM vm_instance
  WHERE deleted IS NULL OR deleted > created
), instants AS (
  SELECT cell_name, d AS moment FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 DAY) t(d), (SELECT DISTINCT cell_name FROM i)
  UNION SELECT cell_name, created FROM i WHERE created >= '2013-01-01' AND created < '2017-01-01'
  UNION SELECT cell_name, deleted FROM i WHERE deleted >= '2013-01-01' AND deleted < '2017-01-01'
), levels AS (
  SELECT t.cell_name, t.moment, coalesce(sum(i.vcpus), 0) AS vcpus, count(i.created) AS running
  FROM instants t LEFT JOIN i ON i.cell_name = t.cell_name AND i.created <= t.moment AND (i.deleted IS NULL OR t.moment < i.deleted) GROUP BY 1, 2
)
SELECT CAST(moment AS DATE) AS day, cell_name, CAST(max(vcpus) AS BIGINT) AS peak_vcpus, first(moment ORDER BY vcpus DESC, moment) AS peak_at
FROM levels GROUP BY 1, 2 HAVING max(running) > 0
