-- Job records per quarter of 2015-2016, all accounts, 0 for empty quarters.
WITH q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
)
SELECT q.quarter_end, CAST(count(j.job_id) AS BIGINT) AS jobs
FROM q LEFT JOIN hpc_job j ON j.end_date BETWEEN q.qs AND q.quarter_end GROUP BY q.quarter_end
