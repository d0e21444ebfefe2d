-- Per quarter of 2015-2016 and rostered user, CPU minutes on accounts like proj% or comp% in any case.
WITH q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), usage AS (
  SELECT q.quarter_end, j.user_id, p.email, p.department, sum(j.cpu_seconds) / 60.0 AS cpu_minutes
  FROM hpc_job j JOIN q ON j.end_date BETWEEN q.qs AND q.quarter_end JOIN hpc_person p ON p.user_id = j.user_id
  WHERE j.account ILIKE 'proj%' OR j.account ILIKE 'comp%'
  GROUP BY 1, 2, 3, 4
)
SELECT quarter_end, user_id, email, department, cpu_minutes FROM usage
