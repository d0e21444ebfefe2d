-- Cell names seen but not expected, and expected names never seen (NULL and empty read as NULL).
WITH seen AS (SELECT DISTINCT CASE WHEN cell_name IS NULL OR cell_name = '' THEN 'NULL' ELSE cell_name END AS cell_name FROM vm_instance),
expected AS (SELECT unnest(['cloud!hub', 'cloud!hub-np', 'cloud!hub-b', 'cloud!hub-priv', 'cloud!west-01', 'cloud!west-02',
  'cloud!north', 'cloud!south-a', 'cloud!south-b', 'cloud!isle', 'cloud!central', 'NULL']) AS cell_name)
SELECT cell_name, 'unexpected' AS status FROM seen WHERE cell_name NOT IN (SELECT cell_name FROM expected)
UNION ALL
SELECT cell_name, 'missing' AS status FROM expected WHERE cell_name NOT IN (SELECT cell_name FROM seen)
