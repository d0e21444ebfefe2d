-- Per quarter and faculty: whole CPU minutes (truncated per user) and users, 0 where none.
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
), q AS (
  SELECT CAST(d AS DATE) AS qs, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), usage AS (
  SELECT q.quarter_end, j.user_id, p.email, p.department, sum(j.cpu_seconds) / 60.0 AS cpu_minutes
  FROM hpc_job j JOIN q ON j.end_date BETWEEN q.qs AND q.quarter_end JOIN hpc_person p ON p.user_id = j.user_id
  WHERE j.account ILIKE 'proj%' OR j.account ILIKE 'comp%'
  GROUP BY 1, 2, 3, 4
), fac AS (
  SELECT u.*, CASE WHEN (CASE WHEN email IS NULL THEN 'Unknown' WHEN NOT contains(email, 'northgate') THEN 'External'
         WHEN dir.faculties IS NULL OR len(dir.faculties) = 0 THEN 'Unknown' ELSE dir.faculties[1] END) <> 'Unknown' THEN (CASE WHEN email IS NULL THEN 'Unknown' WHEN NOT contains(email, 'northgate') THEN 'External'
         WHEN dir.faculties IS NULL OR len(dir.faculties) = 0 THEN 'Unknown' ELSE dir.faculties[1] END)
                   WHEN department IS NULL THEN 'Unknown' ELSE CASE
    WHEN lower(department) IN ('biochemistry', 'optometry') THEN 'MDHS'
    WHEN lower(department) IN ('chemistry', 'school of chemistry', 'botany', 'zoology') THEN 'FoS'
    WHEN lower(department) IN ('faculty of arts', 'arts') THEN 'FoA'
    WHEN lower(department) = 'economics' THEN 'FBE'
    WHEN lower(department) = 'law school' THEN 'MLS'
    WHEN lower(department) = 'architecture' THEN 'ABP'
    WHEN contains(lower(department), 'engineering') THEN 'MSE'
    WHEN contains(lower(department), 'computing') THEN 'MSE'
    WHEN contains(lower(department), 'medicine') THEN 'MDHS'
    WHEN contains(lower(department), 'health') THEN 'MDHS'
    WHEN contains(lower(department), 'veterinary') THEN 'VAS'
    WHEN contains(lower(department), 'education') THEN 'MGSE'
    WHEN contains(lower(department), 'physics') THEN 'FoS'
    WHEN contains(lower(department), 'science') THEN 'FoS'
    WHEN contains(lower(department), 'biochem') THEN 'FoS'
    ELSE 'Unknown' END END AS faculty
  FROM usage u LEFT JOIN dir ON dir.k = lower(trim(u.email))
), grid AS (
  SELECT q.quarter_end, f.faculty FROM q, (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE',
    'Other', 'Unknown', 'VAS', 'VCAMCM']) AS faculty) f
), s AS (
  SELECT quarter_end, faculty, sum(CAST(trunc(cpu_minutes) AS BIGINT)) AS minutes, count(*) AS users FROM fac GROUP BY 1, 2
)
SELECT g.quarter_end, g.faculty, CAST(coalesce(s.minutes, 0) AS BIGINT) AS minutes, CAST(coalesce(s.users, 0) AS BIGINT) AS users
FROM grid g LEFT JOIN s USING (quarter_end, faculty)
