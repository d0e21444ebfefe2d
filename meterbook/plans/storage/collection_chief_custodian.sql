-- First and last chief-investigator custodian per collection; text trimmed, NULL as empty.
WITH cs AS (SELECT collection_id, unnest(custodians) AS cu FROM storage_collection),
ci AS (SELECT collection_id, cu.contact_id AS contact_id, cu.first_name AS first_name, cu.last_name AS last_name,
              cu.email AS email, cu.business_email AS business_email FROM cs WHERE cu.role_id = 293),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY contact_id) rn FROM ci) WHERE rn = 1),
lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY contact_id DESC) rn FROM ci) WHERE rn = 1)
SELECT f.collection_id, coalesce(trim(f.first_name), '') AS first_name, coalesce(trim(f.last_name), '') AS last_name,
  coalesce(trim(f.email), '') AS email, coalesce(trim(l.email), '') AS last_email,
  coalesce(trim(l.business_email), '') AS last_business_email
FROM firsts f JOIN lasts l USING (collection_id)
