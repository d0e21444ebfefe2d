-- Distinct home e-mails per quarter and faculty that used the cloud, HPC or storage.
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
), quarters AS (
  SELECT d, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2017-01-01', INTERVAL 3 MONTH) t(d)
), in_use AS (
  SELECT quarter_end, collection_id, sum(used_capacity) AS used FROM (
    SELECT q.quarter_end, r.*, rank() OVER (PARTITION BY q.quarter_end, collection_id, storage_product_id ORDER BY extraction_date DESC) AS age
    FROM quarters q JOIN storage_reading r ON r.extraction_date <= q.quarter_end WHERE storage_product_id IN (1, 4, 10, 23, 24))
  WHERE age = 1 GROUP BY 1, 2 HAVING sum(used_capacity) > 0
), users AS (
  SELECT q.quarter_end, a.email, 1 AS service FROM quarters q JOIN vm_instance i
    ON (i.deleted >= q.d AND i.deleted < q.quarter_end + INTERVAL 1 DAY) OR (i.created >= q.d AND i.created < q.quarter_end + INTERVAL 1 DAY)
    OR (i.created < q.d AND (i.active OR i.deleted >= q.quarter_end + INTERVAL 1 DAY))
  JOIN cloud_account a ON a.id = i.created_by
  UNION ALL SELECT q.quarter_end, p.email, 2 FROM quarters q JOIN hpc_job j ON j.end_date BETWEEN q.d AND q.quarter_end JOIN hpc_person p USING (user_id)
  UNION ALL SELECT u.quarter_end, c.c.email, 4 FROM in_use u JOIN (SELECT collection_id, unnest(custodians) AS c FROM storage_collection) c USING (collection_id)
), people AS (
  SELECT quarter_end, lower(trim(email)) AS mail, bit_or(service) AS services FROM users WHERE lower(email) LIKE '%northgate%' GROUP BY 1, 2
), counted AS (
  SELECT quarter_end, CASE WHEN len(faculties) > 0 THEN faculties[1] ELSE 'Unknown' END AS faculty, count(*) AS people, count(*) FILTER (WHERE services & 1 > 0) AS cloud,
    count(*) FILTER (WHERE services & 2 > 0) AS hpc, count(*) FILTER (WHERE services & 4 > 0) AS storage, count(*) FILTER (WHERE bit_count(services) > 1) AS several
  FROM people LEFT JOIN dir ON dir.k = mail GROUP BY 1, 2
)
SELECT q.quarter_end, f.faculty, coalesce(people, 0) AS people, coalesce(cloud, 0) AS cloud, coalesce(hpc, 0) AS hpc, coalesce(storage, 0) AS storage, coalesce(several, 0) AS several
FROM quarters q CROSS JOIN (SELECT unnest(['ABP', 'External', 'FBE', 'FoA', 'FoS', 'MDHS', 'MGSE', 'MLS', 'MSE', 'Other', 'Unknown', 'VAS', 'VCAMCM']) AS faculty) f LEFT JOIN counted USING (quarter_end, faculty)
