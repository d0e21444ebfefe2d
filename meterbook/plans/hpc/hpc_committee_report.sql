-- HPC totals, usage rows and hours by faculty, per quarter of 2015 and 2016.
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
), rows AS (
  SELECT CAST(date_trunc('quarter', j.end_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end, j.account, j.user_id, sum(j.cpu_seconds) AS seconds FROM hpc_job j
  WHERE j.user_id IS NOT NULL AND j.end_date >= DATE '2015-01-01' AND j.end_date < DATE '2017-01-01' GROUP BY 1, 2, 3
), listing AS (
  SELECT r.quarter_end, r.account, r.user_id, p.username, p.email, p.first_name || ' ' || p.last_name AS full_name, r.seconds,
    CASE WHEN starts_with(r.account, 'comp') THEN 'MSE'
         WHEN p.user_id IS NOT NULL AND (CASE WHEN p.email IS NULL OR NOT contains(p.email, 'northgate') THEN 'External'
              WHEN p.department IS NULL OR trim(p.department) = '' THEN 'Unknown' ELSE CASE
    WHEN lower(p.department) IN ('biochemistry', 'optometry') THEN 'MDHS'
    WHEN lower(p.department) IN ('chemistry', 'school of chemistry', 'botany', 'zoology') THEN 'FoS'
    WHEN lower(p.department) IN ('faculty of arts', 'arts') THEN 'FoA'
    WHEN lower(p.department) = 'economics' THEN 'FBE'
    WHEN lower(p.department) = 'law school' THEN 'MLS'
    WHEN lower(p.department) = 'architecture' THEN 'ABP'
    WHEN contains(lower(p.department), 'engineering') THEN 'MSE'
    WHEN contains(lower(p.department), 'computing') THEN 'MSE'
    WHEN contains(lower(p.department), 'medicine') THEN 'MDHS'
    WHEN contains(lower(p.department), 'health') THEN 'MDHS'
    WHEN contains(lower(p.department), 'veterinary') THEN 'VAS'
    WHEN contains(lower(p.department), 'education') THEN 'MGSE'
    WHEN contains(lower(p.department), 'physics') THEN 'FoS'
    WHEN contains(lower(p.department), 'science') THEN 'FoS'
    WHEN contains(lower(p.department), 'biochem') THEN 'FoS'
    ELSE 'Unknown' END END) <> 'Unknown'
           THEN (CASE WHEN p.email IS NULL OR NOT contains(p.email, 'northgate') THEN 'External'
              WHEN p.department IS NULL OR trim(p.department) = '' THEN 'Unknown' ELSE CASE
    WHEN lower(p.department) IN ('biochemistry', 'optometry') THEN 'MDHS'
    WHEN lower(p.department) IN ('chemistry', 'school of chemistry', 'botany', 'zoology') THEN 'FoS'
    WHEN lower(p.department) IN ('faculty of arts', 'arts') THEN 'FoA'
    WHEN lower(p.department) = 'economics' THEN 'FBE'
    WHEN lower(p.department) = 'law school' THEN 'MLS'
    WHEN lower(p.department) = 'architecture' THEN 'ABP'
    WHEN contains(lower(p.department), 'engineering') THEN 'MSE'
    WHEN contains(lower(p.department), 'computing') THEN 'MSE'
    WHEN contains(lower(p.department), 'medicine') THEN 'MDHS'
    WHEN contains(lower(p.department), 'health') THEN 'MDHS'
    WHEN contains(lower(p.department), 'veterinary') THEN 'VAS'
    WHEN contains(lower(p.department), 'education') THEN 'MGSE'
    WHEN contains(lower(p.department), 'physics') THEN 'FoS'
    WHEN contains(lower(p.department), 'science') THEN 'FoS'
    WHEN contains(lower(p.department), 'biochem') THEN 'FoS'
    ELSE 'Unknown' END END)
         WHEN p.user_id IS NOT NULL THEN (CASE WHEN p.email IS NULL THEN 'Unknown' WHEN NOT contains(p.email, 'northgate') THEN 'External'
         WHEN dir.faculties IS NULL OR len(dir.faculties) = 0 THEN 'Unknown' ELSE dir.faculties[1] END)
         ELSE 'External' END AS faculty
  FROM rows r LEFT JOIN hpc_person p ON p.user_id = r.user_id LEFT JOIN dir ON dir.k = lower(trim(p.email))
), quarters AS (
  SELECT CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end, year(d) || 'Q' || quarter(d) AS label
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), jobs AS (
  SELECT CAST(date_trunc('quarter', j.end_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end, count(*) AS jobs FROM hpc_job j
  WHERE (account, last_day(CAST(date_trunc('quarter', j.end_date) + INTERVAL 2 MONTH AS DATE))) IN (SELECT (account, quarter_end) FROM listing WHERE faculty <> 'External') GROUP BY 1
), found AS (
  SELECT quarter_end, 'totals' AS section, 'Core compute hours' AS item, floor(sum(seconds) / 3600) AS value FROM listing GROUP BY 1
  UNION ALL SELECT quarter_end, 'totals', 'Jobs and job arrays', jobs FROM jobs
  UNION ALL SELECT quarter_end, 'projects', faculty, count(*) FROM listing GROUP BY 1, 3
  UNION ALL SELECT quarter_end, 'hours', faculty, floor(sum(seconds) / 3600) FROM listing GROUP BY 1, 3
), form AS (
  SELECT 'totals' AS section, unnest(['Core compute hours', 'Jobs and job arrays']) AS item
  UNION ALL SELECT s, f FROM (SELECT unnest(['projects', 'hours']) AS s), (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM']) AS f)
)
SELECT label, section, item, CAST(coalesce(value, 0) AS BIGINT) AS value
FROM quarters CROSS JOIN form LEFT JOIN found USING (quarter_end, section, item)
