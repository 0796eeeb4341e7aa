-- Each distinct valid click line with the latest serve of its ad up to the click's time.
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
), met AS (
  SELECT ad_id, t, min(msg_id) AS ad_msg_id, arg_min(ad_name, msg_id) AS ad_name, arg_min(ad_type, msg_id) AS ad_type
  FROM serves GROUP BY ad_id, t
)
SELECT c.msg_id AS click_msg_id, c.user_id, c.ad_id, s.ad_msg_id, s.ad_name, s.ad_type, c.t - s.t AS lag_ms
FROM clicks c ASOF LEFT JOIN met s ON c.ad_id = s.ad_id AND c.t >= s.t
