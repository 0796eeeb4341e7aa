-- Valid ad-serve messages as typed rows.
WITH serves AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS BIGINT) AS ad_id, f[2] AS ad_name, f[3] AS ad_type,
         TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM ad_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
SELECT msg_id, arrival_ts, ad_id, ad_name, ad_type, epoch_ms(t) AS emit_ts FROM serves
