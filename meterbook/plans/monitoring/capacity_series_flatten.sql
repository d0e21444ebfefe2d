-- Non-null points of every JSON series, plus a zero at each series' first raw timestamp minus 1000 s.
WITH s AS (
  SELECT payload_id, unnest(from_json(body, '[{"target": "VARCHAR", "datapoints": [["DOUBLE"]]}]')) AS x
  FROM monitor_payload WHERE kind = 'series_json'
), p AS (
  SELECT payload_id, x.target AS target, unnest(x.datapoints) AS dp FROM s
)
SELECT payload_id, target, CAST(dp[2] AS BIGINT) AS ts, dp[1] AS value FROM p WHERE dp[1] IS NOT NULL
UNION ALL
SELECT payload_id, x.target, CAST(x.datapoints[1][2] AS BIGINT) - 1000, 0.0 FROM s WHERE len(x.datapoints) > 0
