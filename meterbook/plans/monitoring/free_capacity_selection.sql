-- Free-slot points of ram_8gb for the home cells in the 31 days before 2017-01-01, each once.
WITH s AS (
  SELECT payload_id, unnest(from_json(body, '[{"target": "VARCHAR", "datapoints": [["DOUBLE"]]}]')) AS x
  FROM monitor_payload WHERE kind = 'series_json'
), p AS (
  SELECT x.target AS target, CAST(dp[2] AS BIGINT) AS ts, dp[1] AS value
  FROM (SELECT x, unnest(x.datapoints) AS dp FROM s) WHERE dp[1] IS NOT NULL
  UNION ALL
  SELECT x.target, CAST(x.datapoints[1][2] AS BIGINT) - 1000, 0.0 FROM s WHERE len(x.datapoints) > 0
)
SELECT DISTINCT regexp_extract(target, '^cell\.([^.]+)\.free\.(.+)$', 1) AS cell, ts, value
FROM p
WHERE regexp_extract(target, '^cell\.([^.]+)\.free\.(.+)$', 1) IN ('hub', 'hub-np', 'hub-b', 'hub-priv')
  AND regexp_extract(target, '^cell\.([^.]+)\.free\.(.+)$', 2) = 'ram_8gb'
  AND ts >= epoch(TIMESTAMP '2017-01-01') - 31 * 86400 AND ts < epoch(TIMESTAMP '2017-01-01')
