-- Cores funded per day and contributor by the statements in force, 2013-01-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), in_force AS (
  SELECT days.day, lower(trim(c.contributor)) AS contributor, c.cores
  FROM days JOIN capacity_change c ON c.effective_date <= days.day
  QUALIFY row_number() OVER (
    PARTITION BY days.day, lower(trim(c.contributor)), c.node_id ORDER BY c.effective_date DESC, c.change_id DESC) = 1
)
SELECT day, contributor, CAST(SUM(COALESCE(cores, 0)) AS BIGINT) AS cores
FROM (
  SELECT * FROM in_force
  UNION ALL SELECT day, contributor, 0 FROM days, (VALUES ('national'), ('home'), ('co-funded')) v(contributor)
)
GROUP BY 1, 2
