-- The extract itself: nothing may change on the way through the files.
SELECT * FROM ad_engagement
