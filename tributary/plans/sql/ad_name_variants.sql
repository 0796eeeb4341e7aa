-- Per ad: serves, distinct names, the most served name (ties to the smallest)
-- and its share of the ad's serves.
WITH serves AS (
  SELECT msg_id, arrival_ts, TRY_CAST(f[1] AS BIGINT) AS ad_id, f[2] AS ad_name, f[3] AS ad_type,
         TRY_CAST(f[4] AS BIGINT) AS t
  FROM (SELECT msg_id, arrival_ts, string_split(line, ',') AS f FROM ad_log
        WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-'))
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), per_name AS (
  SELECT ad_id, ad_name, count(*) AS n FROM serves GROUP BY ad_id, ad_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY n DESC, ad_name) AS rk,
         sum(n) OVER (PARTITION BY ad_id) AS total, count(*) OVER (PARTITION BY ad_id) AS names
  FROM per_name
)
SELECT ad_id, CAST(total AS BIGINT) AS serves, names, ad_name AS top_name, n / total AS top_share
FROM ranked WHERE rk = 1
