-- De-duplicated rows; per ad with more than three users, the mean clicks,
-- ranked by it (nulls last, ties by ad id).
SELECT ad_id, users, avg_clicks,
       CAST(row_number() OVER (ORDER BY avg_clicks DESC NULLS LAST, ad_id) AS INTEGER) AS rank
FROM (
  SELECT ad_id, count(DISTINCT user_id) AS users, avg(click_times) AS avg_clicks
  FROM (SELECT DISTINCT * FROM ad_engagement)
  GROUP BY ad_id HAVING count(DISTINCT user_id) > 3
)
