-- Cloud, storage and HPC figures per quarter and faculty, 2013 to 2016.
WITH core AS (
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
)
SELECT quarter_end, faculty, core_hours FROM qh
), people AS (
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
), owners AS (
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
), usage AS (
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
)
SELECT quarter_end, faculty, floor(sum(seconds) / 3600) AS hours FROM listing GROUP BY 1, 2
), quarters AS (
  SELECT d, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), in_use AS (
  SELECT quarter_end, collection_id, sum(used_capacity) AS used FROM (
    SELECT q.quarter_end, r.*, rank() OVER (PARTITION BY q.quarter_end, collection_id, storage_product_id ORDER BY extraction_date DESC) AS age
    FROM quarters q JOIN storage_reading r ON r.extraction_date <= q.quarter_end WHERE storage_product_id IN (1, 4, 10, 23, 24))
  WHERE age = 1 GROUP BY 1, 2 HAVING sum(used_capacity) > 0
), storage AS (
  SELECT quarter_end, coalesce(faculty, 'Unknown') AS faculty, sum(used) AS used FROM in_use LEFT JOIN owners USING (collection_id) GROUP BY 1, 2
)
SELECT c.quarter_end, c.faculty, c.core_hours, p.users, CAST(coalesce(s.used, 0) AS DECIMAL(25,2)) AS storage_used, CAST(coalesce(u.hours, 0) AS BIGINT) AS hpc_hours
FROM core c JOIN people p USING (quarter_end, faculty) LEFT JOIN storage s USING (quarter_end, faculty) LEFT JOIN usage u USING (quarter_end, faculty)
