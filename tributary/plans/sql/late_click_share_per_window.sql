-- Per 10 s window of valid clicks: all clicks, those arriving after the
-- arrival-order watermark (largest earlier click time - 5 s) closed it, and
-- the dropped share.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), marked AS (
  SELECT t, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM clicks
)
SELECT epoch_ms(t - t % 10000) AS window_start, count(*) AS clicks,
       CAST(sum(CASE WHEN wm >= t - t % 10000 + 10000 - 1 THEN 1 ELSE 0 END) AS BIGINT) AS dropped,
       sum(CASE WHEN wm >= t - t % 10000 + 10000 - 1 THEN 1 ELSE 0 END) / count(*) AS dropped_share
FROM marked GROUP BY t - t % 10000
