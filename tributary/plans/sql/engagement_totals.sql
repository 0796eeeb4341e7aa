-- Whole-table rows, clicks and distinct users of the engagement extract.
SELECT count(*) AS rows, CAST(coalesce(sum(click_times), 0) AS BIGINT) AS clicks,
       count(DISTINCT user_id) AS users
FROM ad_engagement
