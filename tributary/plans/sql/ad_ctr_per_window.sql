-- Serves, clicks and click-through ratio per ad and 10 s tumbling window.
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
), tagged AS (
  SELECT ad_id, t, 0 AS is_serve FROM clicks UNION ALL SELECT ad_id, t, 1 FROM serves
), grouped AS (
  SELECT ad_id, t - t % 10000 AS ws, CAST(sum(is_serve) AS BIGINT) AS serves,
         CAST(sum(1 - is_serve) AS BIGINT) AS clicks
  FROM tagged GROUP BY ALL
)
SELECT ad_id, epoch_ms(ws) AS window_start, serves, clicks,
       CASE WHEN serves > 0 THEN clicks / serves END AS ctr
FROM grouped
