-- Faculty of each distinct department: exact alias of the lower-cased text, else the first
-- substring rule in order, else Unknown.
SELECT department,
  CASE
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
    ELSE 'Unknown'
  END AS faculty
FROM (SELECT DISTINCT department FROM hpc_person WHERE department IS NOT NULL)
