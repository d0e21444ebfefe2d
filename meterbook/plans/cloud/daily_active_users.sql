-- Distinct creators per day: home-project instances only in home cells, only elsewhere, in
-- both; and creators of non-home projects in home cells. Rule: any event within the closed
-- day or running across it. 2013-01-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), counted AS (
  SELECT days.day, i.created_by,
         p.id IS NOT NULL AND lower(p.organisation) LIKE '%northgate%' AS home_project,
         i.cell_name IN ('cloud!hub', 'cloud!hub-np', 'cloud!hub-b', 'cloud!hub-priv') AS home_cell,
         i.cell_name
  FROM days JOIN vm_instance i
    ON (i.deleted BETWEEN days.day AND days.day + INTERVAL 1 DAY)
    OR (i.created BETWEEN days.day AND days.day + INTERVAL 1 DAY)
    OR (i.created < days.day AND (i.active OR i.deleted > days.day + INTERVAL 1 DAY))
  LEFT JOIN cloud_project p ON p.id = i.project_id
  WHERE i.created_by IS NOT NULL
), per_user AS (
  SELECT day, created_by,
         bool_or(home_project AND cell_name IS NOT NULL AND home_cell) AS h,
         bool_or(home_project AND cell_name IS NOT NULL AND NOT home_cell) AS w,
         bool_or(NOT coalesce(home_project, false) AND cell_name IS NOT NULL AND home_cell) AS o
  FROM counted GROUP BY day, created_by
)
SELECT days.day,
       CAST(count(*) FILTER (WHERE h AND NOT w) AS BIGINT) AS at_home_only,
       CAST(count(*) FILTER (WHERE w AND NOT h) AS BIGINT) AS elsewhere_only,
       CAST(count(*) FILTER (WHERE h AND w) AS BIGINT) AS in_both,
       CAST(count(*) FILTER (WHERE o) AS BIGINT) AS others_at_home
FROM days LEFT JOIN per_user u ON u.day = days.day
GROUP BY days.day
