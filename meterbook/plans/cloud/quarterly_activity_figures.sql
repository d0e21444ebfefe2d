-- Six distinct counts per calendar quarter of 2013-2016 for the committee report.
WITH q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
         CAST(d AS TIMESTAMP) AS a, CAST(d + INTERVAL 3 MONTH AS TIMESTAMP) AS b,
         strftime(d, '%Y') || 'Q' || CAST(quarter(d) AS VARCHAR) AS label
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), i AS (
  SELECT i.*, coalesce(lower(p.organisation) LIKE '%northgate%', false) AS home, p.personal,
         a.email, coalesce(lower(a.email) LIKE '%northgate%', false) AS home_user
  FROM vm_instance i LEFT JOIN cloud_project p ON p.id = i.project_id LEFT JOIN cloud_account a ON a.id = i.created_by
), loose AS (
  SELECT q.quarter_end, count(DISTINCT i.project_id) AS projects_active
  FROM q JOIN i ON (q.a <= i.deleted AND i.deleted < q.b) OR (q.a <= i.created AND i.created <= q.b)
                OR (i.active AND i.created <= q.b)
  GROUP BY 1
), per AS (
  SELECT q.quarter_end,
    count(DISTINCT CASE WHEN home AND NOT personal THEN i.project_id END) AS approved_home_projects,
    count(DISTINCT CASE WHEN home THEN i.project_id END) AS home_projects,
    count(DISTINCT CASE WHEN home_user THEN i.project_id END) AS projects_with_home_users,
    count(DISTINCT lower(trim(i.email))) AS admins_active,
    count(DISTINCT CASE WHEN home_user THEN i.created_by END) AS home_users_active
  FROM q JOIN i ON (q.a <= i.deleted AND i.deleted < q.b) OR (q.a <= i.created AND i.created < q.b)
                OR (i.created < q.a AND (i.active OR q.b <= i.deleted))
  GROUP BY 1
)
SELECT q.quarter_end, q.label,
  CAST(coalesce(projects_active, 0) AS BIGINT) AS projects_active,
  CAST(coalesce(approved_home_projects, 0) AS BIGINT) AS approved_home_projects,
  CAST(coalesce(home_projects, 0) AS BIGINT) AS home_projects,
  CAST(coalesce(projects_with_home_users, 0) AS BIGINT) AS projects_with_home_users,
  CAST(coalesce(admins_active, 0) AS BIGINT) AS admins_active,
  CAST(coalesce(home_users_active, 0) AS BIGINT) AS home_users_active
FROM q LEFT JOIN loose USING (quarter_end) LEFT JOIN per USING (quarter_end)
