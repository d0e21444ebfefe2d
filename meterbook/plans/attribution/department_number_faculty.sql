-- Per directory entry, the faculties of its department numbers (first three characters binned),
-- distinct in first-seen order, and the first of them.
WITH nums AS (
  SELECT entry_no, unnest(department_numbers) AS num, unnest(range(len(department_numbers))) AS pos
  FROM staff_directory
), binned AS (
  SELECT entry_no, pos, CASE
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
      ELSE 'Other' END AS faculty
  FROM nums
), firsts AS (
  SELECT entry_no, faculty, min(pos) AS pos FROM binned GROUP BY entry_no, faculty
), lists AS (
  SELECT entry_no, list(faculty ORDER BY pos) AS faculties FROM firsts GROUP BY entry_no
)
SELECT s.entry_no, coalesce(l.faculties, CAST([] AS VARCHAR[])) AS faculties,
       coalesce(l.faculties[1], 'Unknown') AS first_faculty
FROM staff_directory s LEFT JOIN lists l USING (entry_no)
