-- Per hour, the most users active at one moment, counted at every moment at which a user
-- becomes active and at every start of an hour.  A user is active for 30 minutes after a click.
WITH clicks AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS INTEGER) AS user_id, f[2] AS username,
         TRY_CAST(f[3] AS BIGINT) AS ad_id, TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM click_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), moments AS (
  SELECT t FROM clicks UNION SELECT h * 3600000 FROM (
    SELECT DISTINCT unnest([t // 3600000, (t + 1799999) // 3600000]) AS h FROM clicks)
), counted AS (
  SELECT m.t, count(DISTINCT user_id) AS users FROM moments m JOIN clicks c ON c.t <= m.t AND m.t < c.t + 1800000
  GROUP BY m.t
)
SELECT epoch_ms(t // 3600000 * 3600000) AS hour_start, max(users) AS peak_users,
       epoch_ms(arg_min(t, (-users, t))) AS peak_at
FROM counted GROUP BY t // 3600000
