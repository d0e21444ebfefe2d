-- Top twenty home projects per day by vCPUs of instances touched that day but not created
-- and deleted within it (SQL three-valued logic), 2013-01-01 <= day < 2017-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
), projects AS (
  SELECT id, display_name FROM cloud_project WHERE lower(organisation) LIKE '%northgate%'
), sums AS (
  SELECT days.day, i.project_id, CAST(SUM(i.vcpus) AS BIGINT) AS vcpus
  FROM days JOIN vm_instance i
    ON ((i.deleted BETWEEN days.day AND days.day + INTERVAL 1 DAY)
        OR (i.created BETWEEN days.day AND days.day + INTERVAL 1 DAY)
        OR (i.created < days.day AND (i.active OR i.deleted > days.day + INTERVAL 1 DAY)))
   AND NOT ((i.deleted BETWEEN days.day AND days.day + INTERVAL 1 DAY)
            AND (i.created BETWEEN days.day AND days.day + INTERVAL 1 DAY))
  WHERE i.project_id IN (SELECT id FROM projects)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY vcpus DESC, project_id) AS INTEGER) AS rank FROM sums
)
SELECT r.day, r.rank, r.project_id, p.display_name, r.vcpus
FROM ranked r JOIN projects p ON p.id = r.project_id
WHERE r.rank <= 20
