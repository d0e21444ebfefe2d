-- Faculties and display name of each distinct account e-mail from the directory snapshot:
-- non-home addresses are External; no entry or no department numbers give Unknown.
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
), emails AS (
  SELECT DISTINCT email FROM cloud_account WHERE email IS NOT NULL
), looked AS (
  SELECT e.email,
    CASE WHEN NOT contains(e.email, 'northgate') THEN ['External']
         WHEN dir.faculties IS NULL OR len(dir.faculties) = 0 THEN ['Unknown']
         ELSE dir.faculties END AS faculties,
    CASE WHEN contains(e.email, 'northgate') THEN dir.display_name END AS display_name
  FROM emails e LEFT JOIN dir ON dir.k = lower(trim(e.email))
)
SELECT email, faculties, faculties[1] AS faculty, display_name FROM looked
