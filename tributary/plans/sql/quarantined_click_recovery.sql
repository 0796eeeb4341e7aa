-- Rejected click lines that are clicks once fields are stripped and written times are read.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), looked_at AS (
  SELECT msg_id, list_transform(string_split(line, ','), lambda x: regexp_replace(regexp_replace(x, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')) AS f
  FROM click_log WHERE line IS NOT NULL AND msg_id NOT IN (SELECT msg_id FROM clicks)
), parsed AS (
  SELECT msg_id, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username, TRY_CAST(f[3] AS BIGINT) AS ad_id,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT)
              WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_ms(try_strptime(f[4], '%Y-%m-%d %H:%M:%S')) END AS t
  FROM looked_at WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
)
SELECT msg_id, user_id, username, ad_id, epoch_ms(t) AS emit_ts, strftime(epoch_ms(t), '%Y-%m-%d %H:%M:%S') AS emit_text
FROM parsed WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND t IS NOT NULL
