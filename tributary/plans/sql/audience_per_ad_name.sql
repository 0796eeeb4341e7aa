-- Rows, clicks and distinct users per ad type exactly as written.
SELECT ad_name, count(*) AS rows, CAST(coalesce(sum(click_times), 0) AS BIGINT) AS clicks,
       count(DISTINCT user_id) AS users
FROM ad_engagement GROUP BY ad_name
