-- One faculty per collection: its home request's sub-organisation, else the chief custodian's directory faculty
-- by e-mail and then business e-mail, else Unknown.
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
), chief AS (
  SELECT collection_id, email, business_email FROM (
    SELECT collection_id, cu.contact_id AS contact_id, CASE WHEN trim(cu.email) <> '' THEN cu.email END AS email, CASE WHEN trim(cu.business_email) <> '' THEN cu.business_email END AS business_email,
      row_number() OVER (PARTITION BY collection_id ORDER BY cu.contact_id DESC) AS rn
    FROM (SELECT collection_id, unnest(custodians) AS cu FROM storage_collection) WHERE cu.role_id = 293)
  WHERE rn = 1
), cf AS (
  SELECT c.collection_id, CASE
    WHEN c.institution_id = 2 AND c.suborg_id BETWEEN 1 AND 11 THEN
      ['ABP', 'FBE', 'FoA', 'MGSE', 'MSE', 'MLS', 'MDHS', 'FoS', 'VAS', 'VCAMCM', 'Other'][c.suborg_id]
    WHEN ch.collection_id IS NOT NULL AND ch.email IS NOT NULL AND NOT contains(ch.email, 'northgate') THEN 'External'
    WHEN ch.collection_id IS NOT NULL AND ch.email IS NOT NULL AND len(d1.faculties) > 0 THEN d1.faculties[1]
    WHEN ch.collection_id IS NOT NULL AND ch.business_email IS NOT NULL AND NOT contains(ch.business_email, 'northgate') THEN 'External'
    WHEN ch.collection_id IS NOT NULL AND ch.business_email IS NOT NULL AND len(d2.faculties) > 0 THEN d2.faculties[1]
    ELSE 'Unknown' END AS faculty
  FROM storage_collection c LEFT JOIN chief ch USING (collection_id)
  LEFT JOIN dir d1 ON d1.k = lower(trim(ch.email)) LEFT JOIN dir d2 ON d2.k = lower(trim(ch.business_email))
)
SELECT collection_id, faculty FROM cf
