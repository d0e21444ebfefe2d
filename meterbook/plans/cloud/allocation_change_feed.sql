-- Per day of 2013-2016 and project, the last revision modified that day (ties to the greater id).
SELECT day, project_id, id, modified_time FROM (
  SELECT CAST(modified_time AS DATE) AS day, project_id, id, modified_time,
         row_number() OVER (PARTITION BY CAST(modified_time AS DATE), project_id ORDER BY modified_time DESC, id DESC) AS rn
  FROM allocation_revision
  WHERE project_id IS NOT NULL AND project_id <> '' AND modified_time IS NOT NULL
    AND modified_time >= TIMESTAMP '2013-01-01' AND modified_time < TIMESTAMP '2017-01-01')
WHERE rn = 1
