-- Valid click messages as typed rows.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
SELECT msg_id, arrival_ts, user_id, username, ad_id, epoch_ms(t) AS emit_ts FROM clicks
