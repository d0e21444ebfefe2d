-- Distinct home e-mails of creators active in each quarter of 2013-2016, per directory faculty.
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
)
SELECT quarter_end, faculty, users FROM qa
