-- Valid key-line messages as typed keyed events.
WITH events AS (
  SELECT msg_id, arrival_ts, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t, TRY_CAST(f[3] AS BIGINT) AS c
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM key_lines
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)
SELECT msg_id, arrival_ts, key, epoch_ms(t) AS event_ts, c AS count FROM events
