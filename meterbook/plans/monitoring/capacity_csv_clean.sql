-- Lines of CSV capacity series whose value field is not empty.
WITH l AS (
  SELECT payload_id, unnest(string_split(body, chr(10))) AS line FROM monitor_payload WHERE kind = 'series_csv'
), f AS (
  SELECT payload_id, string_split(line, ',') AS parts FROM l WHERE length(trim(line)) > 0
)
SELECT payload_id, parts[1] AS target, strptime(parts[2], '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(trim(parts[-1]) AS DOUBLE) AS value
FROM f WHERE len(parts) >= 3 AND length(trim(parts[-1])) > 0
