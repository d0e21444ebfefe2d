-- The latest quarter's activity counts, user shares and core-hour shares as one sectioned table.
WITH act AS (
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
), lastq AS (
  SELECT * FROM act WHERE quarter_end = (SELECT max(quarter_end) FROM act)
), us AS (
WITH q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
         CAST(d AS TIMESTAMP) AS a, CAST(d + INTERVAL 3 MONTH AS TIMESTAMP) AS b
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), d AS (
  SELECT lower(trim(mail)) AS k, entry_no, department_numbers, display_names FROM staff_directory
), first_entry AS (
  SELECT k, display_names[1] AS display_name
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY entry_no) AS rn FROM d) WHERE rn = 1
), nums AS (
  SELECT k, entry_no, unnest(department_numbers) AS num, unnest(range(len(department_numbers))) AS pos FROM d
), binned AS (
  SELECT k, entry_no * 100000 + pos AS ord, CASE
      WHEN length(substr(num, 1, 3)) < 3 OR TRY_CAST(substr(num, 1, 3) AS INTEGER) IS NULL THEN 'Other'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 100 THEN 'Other'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 250 THEN 'FoA'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 300 THEN 'VAS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 400 THEN 'FBE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 460 THEN 'MSE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 500 THEN 'MGSE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 600 THEN 'MDHS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 700 THEN 'FoS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 730 THEN 'ABP'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 750 THEN 'MLS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 780 THEN 'VCAMCM'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 900 THEN 'MDHS'
      ELSE 'Other' END AS faculty FROM nums
), firsts AS (
  SELECT k, faculty, min(ord) AS ord FROM binned GROUP BY k, faculty
), lists AS (
  SELECT k, list(faculty ORDER BY ord) AS faculties FROM firsts GROUP BY k
), dir AS (
  SELECT f.k, f.display_name, l.faculties FROM first_entry f LEFT JOIN lists l USING (k)
), users AS (
  SELECT DISTINCT q.quarter_end, lower(trim(a.email)) AS mail
  FROM q JOIN vm_instance i ON (q.a <= i.deleted AND i.deleted < q.b) OR (q.a <= i.created AND i.created < q.b)
       OR (i.created < q.a AND (i.active OR q.b <= i.deleted))
  JOIN cloud_account a ON a.id = i.created_by
  WHERE lower(a.email) LIKE '%northgate%'
), uf AS (
  SELECT u.quarter_end, CASE WHEN NOT contains(u.mail, 'northgate') THEN 'External'
    WHEN dir.faculties IS NULL OR len(dir.faculties) = 0 THEN 'Unknown' ELSE dir.faculties[1] END AS faculty
  FROM users u LEFT JOIN dir ON dir.k = lower(trim(u.mail))
), qa AS (
  SELECT q.quarter_end, f.faculty, CAST(count(uf.faculty) AS BIGINT) AS users
  FROM q CROSS JOIN (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM']) AS faculty) f
  LEFT JOIN uf ON uf.quarter_end = q.quarter_end AND uf.faculty = f.faculty
  GROUP BY 1, 2
), last AS (
  SELECT * FROM qa WHERE quarter_end = (SELECT max(quarter_end) FROM qa) AND faculty <> 'Unknown'
)
SELECT quarter_end, faculty, users,
  CASE WHEN sum(users) OVER () = 0 THEN 0.0 ELSE round_even(100.0 * users / sum(users) OVER (), 2) END AS percentage
FROM last
), ch AS (
WITH q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
         CAST(d AS TIMESTAMP) AS a, CAST(d + INTERVAL 3 MONTH AS TIMESTAMP) AS b
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), pfa AS (
WITH d AS (
  SELECT lower(trim(mail)) AS k, entry_no, department_numbers, display_names FROM staff_directory
), first_entry AS (
  SELECT k, display_names[1] AS display_name
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY entry_no) AS rn FROM d) WHERE rn = 1
), nums AS (
  SELECT k, entry_no, unnest(department_numbers) AS num, unnest(range(len(department_numbers))) AS pos FROM d
), binned AS (
  SELECT k, entry_no * 100000 + pos AS ord, CASE
      WHEN length(substr(num, 1, 3)) < 3 OR TRY_CAST(substr(num, 1, 3) AS INTEGER) IS NULL THEN 'Other'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 100 THEN 'Other'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 250 THEN 'FoA'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 300 THEN 'VAS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 400 THEN 'FBE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 460 THEN 'MSE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 500 THEN 'MGSE'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 600 THEN 'MDHS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 700 THEN 'FoS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 730 THEN 'ABP'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 750 THEN 'MLS'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 780 THEN 'VCAMCM'
      WHEN TRY_CAST(substr(num, 1, 3) AS INTEGER) < 900 THEN 'MDHS'
      ELSE 'Other' END AS faculty FROM nums
), firsts AS (
  SELECT k, faculty, min(ord) AS ord FROM binned GROUP BY k, faculty
), lists AS (
  SELECT k, list(faculty ORDER BY ord) AS faculties FROM firsts GROUP BY k
), dir AS (
  SELECT f.k, f.display_name, l.faculties FROM first_entry f LEFT JOIN lists l USING (k)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id DESC) AS rn
    FROM allocation_revision WHERE project_id IS NOT NULL AND project_id <> '') WHERE rn = 1
), alloc AS (
  SELECT *, CASE
    WHEN for_code IS NULL OR for_code = '' THEN 'Unknown'
    WHEN starts_with(for_code, '11') OR starts_with(for_code, '0304') OR starts_with(for_code, '0604')
      OR starts_with(for_code, '0606') OR starts_with(for_code, '0903') OR starts_with(for_code, '1004')
      OR starts_with(for_code, '1701') OR starts_with(for_code, '1702') THEN 'MDHS'
    WHEN starts_with(for_code, '01') OR starts_with(for_code, '02') OR starts_with(for_code, '06')
      OR starts_with(for_code, '08') OR starts_with(for_code, '09') OR starts_with(for_code, '10') THEN 'MSE'
    WHEN starts_with(for_code, '13') THEN 'MGSE'
    WHEN starts_with(for_code, '03') OR starts_with(for_code, '04') OR starts_with(for_code, '05') THEN 'FoS'
    WHEN starts_with(for_code, '19') OR starts_with(for_code, '20') OR starts_with(for_code, '22') THEN 'FoA'
    WHEN starts_with(for_code, '07') THEN 'VAS'
    WHEN starts_with(for_code, '12') THEN 'ABP'
    WHEN starts_with(for_code, '14') OR starts_with(for_code, '1501') OR starts_with(for_code, '1502') THEN 'FBE'
    ELSE 'Unknown' END AS for_faculty FROM (
    SELECT *, CASE
      WHEN for_percentage_1 IS NULL OR for_percentage_2 IS NULL OR for_percentage_3 IS NULL THEN field_of_research_1
      WHEN for_percentage_2 >= for_percentage_1 AND for_percentage_2 >= for_percentage_3 THEN field_of_research_2
      WHEN for_percentage_3 >= for_percentage_1 AND for_percentage_3 >= for_percentage_2 THEN field_of_research_3
      ELSE field_of_research_1 END AS for_code
    FROM latest)
), looked AS (
  SELECT p.id AS project_id, a.chief_investigator, a.contact_email, p.description, a.for_code, a.for_faculty,
    list_filter(CASE WHEN a.chief_investigator IS NULL THEN ['Unknown']
         WHEN NOT contains(a.chief_investigator, 'northgate') THEN ['External']
         WHEN ci.faculties IS NULL OR len(ci.faculties) = 0 THEN ['Unknown']
         ELSE ci.faculties END, lambda x: x <> 'Unknown') AS ci_list,
    list_filter(CASE WHEN a.contact_email IS NULL THEN ['Unknown']
         WHEN NOT contains(a.contact_email, 'northgate') THEN ['External']
         WHEN ct.faculties IS NULL OR len(ct.faculties) = 0 THEN ['Unknown']
         ELSE ct.faculties END, lambda x: x <> 'Unknown') AS ct_list
  FROM cloud_project p JOIN alloc a ON a.project_id = p.id
  LEFT JOIN dir ci ON ci.k = lower(trim(a.chief_investigator))
  LEFT JOIN dir ct ON ct.k = lower(trim(a.contact_email))
  WHERE NOT p.personal AND lower(p.organisation) LIKE '%northgate%'
), cands AS (
  SELECT *, CASE WHEN len(ci_list) > 0 THEN ci_list WHEN len(ct_list) > 0 THEN ct_list ELSE [for_faculty] END AS c
  FROM looked
)
SELECT project_id, chief_investigator, contact_email, description, for_code,
  CASE WHEN len(c) = 1 THEN c[1]
       WHEN list_contains(c, for_faculty) THEN for_faculty
       WHEN list_contains(c, 'MDHS') THEN 'MDHS'
       WHEN len(list_filter(c, lambda x: x <> 'Other')) > 0 THEN list_filter(c, lambda x: x <> 'Other')[-1]
       ELSE c[-1] END AS faculty
FROM cands
), ph AS (
  SELECT q.quarter_end, i.project_id,
    round(sum(CAST(i.vcpus AS HUGEINT) * date_diff('microsecond', greatest(i.created, q.a), least(coalesce(i.deleted, TIMESTAMP '2017-01-01'), q.b))) / 3600000000.0) AS h
  FROM q JOIN vm_instance i ON i.created < q.b AND (i.deleted IS NULL OR i.deleted > q.a)
  WHERE i.project_id IN (SELECT id FROM cloud_project WHERE lower(organisation) LIKE '%northgate%' AND id IN (SELECT project_id FROM allocation_revision))
  GROUP BY 1, 2
), qh AS (
  SELECT q.quarter_end, f.faculty, CAST(coalesce(sum(ph.h), 0) AS BIGINT) AS core_hours
  FROM q CROSS JOIN (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM']) AS faculty) f
  LEFT JOIN (SELECT ph.quarter_end, ph.h, pfa.faculty FROM ph JOIN pfa ON pfa.project_id = ph.project_id WHERE ph.h > 0) ph
    ON ph.quarter_end = q.quarter_end AND ph.faculty = f.faculty
  GROUP BY 1, 2
), last AS (
  SELECT * FROM qh WHERE quarter_end = (SELECT max(quarter_end) FROM qh) AND faculty <> 'Unknown'
)
SELECT quarter_end, faculty, core_hours,
  CASE WHEN sum(core_hours) OVER () = 0 THEN 0.0 ELSE round_even(100.0 * core_hours / sum(core_hours) OVER (), 2) END AS percentage
FROM last
)
SELECT label, 'activity' AS section, 'projects_active' AS item, projects_active AS value, CAST(NULL AS DOUBLE) AS percentage FROM lastq
UNION ALL SELECT label, 'activity', 'approved_home_projects', approved_home_projects, NULL FROM lastq
UNION ALL SELECT label, 'activity', 'home_users_active', home_users_active, NULL FROM lastq
UNION ALL SELECT l.label, 'users', us.faculty, us.users, us.percentage FROM us JOIN lastq l USING (quarter_end)
UNION ALL SELECT l.label, 'core_hours', ch.faculty, ch.core_hours, ch.percentage FROM ch JOIN lastq l USING (quarter_end)
