-- Per user and ad, sessions of clicks closed by a gap of at least 30 minutes.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), flagged AS (
  SELECT user_id, ad_id, msg_id, t,
         CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= 1800000 THEN 1 ELSE 0 END AS starts
  FROM clicks WINDOW w AS (PARTITION BY user_id, ad_id ORDER BY t, msg_id)
), numbered AS (
  SELECT user_id, ad_id, t, sum(starts) OVER (PARTITION BY user_id, ad_id ORDER BY t, msg_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM flagged
)
SELECT user_id, ad_id, epoch_ms(min(t)) AS session_start, epoch_ms(max(t) + 1800000) AS session_end,
       count(*) AS clicks
FROM numbered GROUP BY user_id, ad_id, s
