-- Clicks per ad in 10 s windows sliding by 5 s; a click counts for a window
-- unless the arrival-order watermark (largest earlier time - 5 s) closed it.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), marked AS (
  SELECT *, max(t) OVER (ORDER BY arrival_ts, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM clicks
), windows AS (
  SELECT ad_id, wm, (t - t % 5000) - i * 5000 AS ws FROM marked, range(2) r(i)
)
SELECT ad_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS clicks
FROM windows WHERE wm IS NULL OR wm < ws + 10000 - 1
GROUP BY ALL
