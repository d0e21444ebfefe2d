-- Floor of the lowest national, target or cell uptime per service, and over all services.
WITH u AS (
  SELECT unnest(from_json(body, '[{"service": "VARCHAR", "national": "DOUBLE", "target": "DOUBLE", "cells": [{"name": "VARCHAR", "uptime": "DOUBLE"}]}]')) AS x
  FROM monitor_payload WHERE kind = 'uptime_json'
), low AS (
  SELECT x.service AS service, least(x.national, x.target, coalesce(list_min(list_transform(x.cells, lambda c: c.uptime)), x.national)) AS low FROM u
)
SELECT service, CAST(floor(min(low)) AS BIGINT) AS lowest FROM low GROUP BY service
UNION ALL
SELECT NULL AS service, CAST(floor(min(low)) AS BIGINT) FROM low
