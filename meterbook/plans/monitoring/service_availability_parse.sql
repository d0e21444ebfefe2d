-- Per service, the last availability row (by fetch time, payload and row order), Average rows skipped.
WITH r AS (
  SELECT payload_id, fetched_at, unnest(regexp_extract_all(body, '(?s)<tr class=[''"]data(?:Odd|Even)[''"][^>]*>(.*?)</tr>', 1)) AS row,
         unnest(range(len(regexp_extract_all(body, '(?s)<tr class=[''"]data(?:Odd|Even)[''"][^>]*>(.*?)</tr>', 1)))) AS pos
  FROM monitor_payload WHERE kind = 'availability_html'
), c AS (
  SELECT payload_id, fetched_at, pos,
         list_transform(regexp_extract_all(row, '(?s)<td[^>]*>(.*?)</td>', 1), lambda t: trim(regexp_replace(t, '<[^>]*>', '', 'g'))) AS cells
  FROM r
), p AS (
  SELECT payload_id, fetched_at, pos, cells[1] AS host, cells[2] AS service,
    TRY_CAST(regexp_extract(cells[3], '(-?[0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS ok,
    TRY_CAST(regexp_extract(cells[4], '(-?[0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS warning,
    TRY_CAST(regexp_extract(cells[5], '(-?[0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS unknown,
    TRY_CAST(regexp_extract(cells[6], '(-?[0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE) AS critical
  FROM c WHERE len(cells) >= 7
)
SELECT service, host, ok, warning, unknown, critical FROM (
  SELECT *, row_number() OVER (PARTITION BY service ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
  FROM p WHERE service <> 'Average')
WHERE rn = 1
