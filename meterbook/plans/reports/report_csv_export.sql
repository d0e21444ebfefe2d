-- The daily faculty-usage table in wide form: one row per day, a column per faculty.
SELECT day, CAST(sum(vcpus) FILTER (WHERE faculty = 'ABP') AS BIGINT) AS "ABP", CAST(sum(vcpus) FILTER (WHERE faculty = 'External') AS BIGINT) AS "External", CAST(sum(vcpus) FILTER (WHERE faculty = 'FBE') AS BIGINT) AS "FBE", CAST(sum(vcpus) FILTER (WHERE faculty = 'FoA') AS BIGINT) AS "FoA", CAST(sum(vcpus) FILTER (WHERE faculty = 'FoS') AS BIGINT) AS "FoS", CAST(sum(vcpus) FILTER (WHERE faculty = 'MDHS') AS BIGINT) AS "MDHS", CAST(sum(vcpus) FILTER (WHERE faculty = 'MGSE') AS BIGINT) AS "MGSE", CAST(sum(vcpus) FILTER (WHERE faculty = 'MLS') AS BIGINT) AS "MLS", CAST(sum(vcpus) FILTER (WHERE faculty = 'MSE') AS BIGINT) AS "MSE", CAST(sum(vcpus) FILTER (WHERE faculty = 'Other') AS BIGINT) AS "Other", CAST(sum(vcpus) FILTER (WHERE faculty = 'Unknown') AS BIGINT) AS "Unknown", CAST(sum(vcpus) FILTER (WHERE faculty = 'VAS') AS BIGINT) AS "VAS", CAST(sum(vcpus) FILTER (WHERE faculty = 'VCAMCM') AS BIGINT) AS "VCAMCM"
FROM (
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)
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
), projects AS (
  SELECT id FROM cloud_project WHERE NOT personal AND lower(organisation) LIKE '%northgate%'
), s AS (
  SELECT days.day, coalesce(pfa.faculty, 'Unknown') AS faculty, sum(i.vcpus) AS vcpus
  FROM days JOIN vm_instance i ON (i.created < days.day + INTERVAL 1 DAY AND (i.deleted > days.day + INTERVAL 1 DAY OR i.active))
    OR (i.created < days.day AND days.day < i.deleted AND i.deleted < days.day + INTERVAL 1 DAY)
  LEFT JOIN pfa ON pfa.project_id = i.project_id
  WHERE i.project_id IN (SELECT id FROM projects)
  GROUP BY 1, 2
)
SELECT days.day, f.faculty, CAST(coalesce(s.vcpus, 0) AS BIGINT) AS vcpus
FROM days CROSS JOIN (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM']) AS faculty) f LEFT JOIN s ON s.day = days.day AND s.faculty = f.faculty
) GROUP BY day
