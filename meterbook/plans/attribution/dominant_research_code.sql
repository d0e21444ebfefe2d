-- The dominant research code of each revision: largest percentage, ties to 2 then 3, any NULL gives 1.
SELECT id, pick,
       CASE pick WHEN 2 THEN field_of_research_2 WHEN 3 THEN field_of_research_3 ELSE field_of_research_1 END AS for_code
FROM (
  SELECT *, CAST(CASE
      WHEN for_percentage_1 IS NULL OR for_percentage_2 IS NULL OR for_percentage_3 IS NULL THEN 1
      WHEN for_percentage_2 >= for_percentage_1 AND for_percentage_2 >= for_percentage_3 THEN 2
      WHEN for_percentage_3 >= for_percentage_1 AND for_percentage_3 >= for_percentage_2 THEN 3
      ELSE 1 END AS INTEGER) AS pick
  FROM allocation_revision)
