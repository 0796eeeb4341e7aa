-- Per user and ad, distinct valid click lines, the latest of them and the ad's latest serve.
WITH all_clicks AS (
  SELECT line, msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT line, msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), clicks AS (
  SELECT * FROM all_clicks QUALIFY row_number() OVER (PARTITION BY line ORDER BY arrival_ts, msg_id) = 1
), serves AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS BIGINT) AS ad_id, f[2] AS ad_name, f[3] AS ad_type,
         TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM ad_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), per_user AS (
  SELECT user_id, ad_id, count(*) AS click_times, max(t) AS ts_ms FROM clicks GROUP BY user_id, ad_id
), last_click AS (
  SELECT user_id, ad_id, username FROM clicks
  QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY t DESC, msg_id DESC) = 1
), last_serve AS (
  SELECT ad_id, ad_name, ad_type FROM serves
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY t DESC, msg_id DESC) = 1
)
SELECT user_id, username, ad_id, ad_name, ad_type, click_times, ts_ms
FROM per_user JOIN last_click USING (user_id, ad_id) LEFT JOIN last_serve USING (ad_id)
