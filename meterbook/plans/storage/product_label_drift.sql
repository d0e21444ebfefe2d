-- Product labels seen but not expected, and expected but never seen.
WITH seen AS (SELECT DISTINCT product_label AS label FROM storage_product WHERE product_label IS NOT NULL),
expected AS (SELECT unnest(['Computational.Home', 'Market.Home', 'Vault.Home.Object', 'Market.Home.Mediastore',
  'Market.Home.Cluster', 'Market.Partner.File', 'Vault.Partner']) AS label)
SELECT label, 'unexpected' AS status FROM seen WHERE label NOT IN (SELECT label FROM expected)
UNION ALL
SELECT label, 'missing' AS status FROM expected WHERE label NOT IN (SELECT label FROM seen)
