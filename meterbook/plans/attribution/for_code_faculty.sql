-- Faculty of each revision's dominant research code by ordered prefix rules.
WITH d AS (
  SELECT id, CASE
      WHEN for_percentage_1 IS NULL OR for_percentage_2 IS NULL OR for_percentage_3 IS NULL THEN field_of_research_1
      WHEN for_percentage_2 >= for_percentage_1 AND for_percentage_2 >= for_percentage_3 THEN field_of_research_2
      WHEN for_percentage_3 >= for_percentage_1 AND for_percentage_3 >= for_percentage_2 THEN field_of_research_3
      ELSE field_of_research_1 END AS for_code
  FROM allocation_revision)
SELECT id, for_code, CASE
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
    ELSE 'Unknown' END AS faculty
FROM d
