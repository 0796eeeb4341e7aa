-- Clicks paired with serves of the same ad in the 10 s up to the click.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), serves AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS BIGINT) AS ad_id, f[2] AS ad_name, f[3] AS ad_type,
         TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM ad_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
SELECT c.msg_id AS click_msg_id, s.msg_id AS ad_msg_id, c.username, s.ad_name, s.ad_type,
       c.t - s.t AS lag_ms
FROM clicks c JOIN serves s ON c.ad_id = s.ad_id AND s.t BETWEEN c.t - 10000 AND c.t
