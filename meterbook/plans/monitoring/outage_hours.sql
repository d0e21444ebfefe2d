-- Distinct outages per service and planned flag with their hours; reversed times count by absolute length.
WITH o AS (
  SELECT DISTINCT x.service, x."start", x."end", x.planned FROM (
    SELECT unnest(from_json(body, '[{"service": "VARCHAR", "start": "BIGINT", "end": "BIGINT", "planned": "BOOLEAN"}]')) AS x
    FROM monitor_payload WHERE kind = 'outage_json')
)
SELECT service, planned, CAST(count(*) AS BIGINT) AS outages, sum(abs("end" - "start")) / 3600000.0 AS hours
FROM o GROUP BY service, planned
