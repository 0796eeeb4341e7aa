-- Comma-separated words of non-empty lines, trailing empty tokens dropped,
-- leading and inner empty tokens kept.
WITH stripped AS (
  SELECT regexp_replace(line, ',+$', '') AS l FROM key_lines WHERE line IS NOT NULL
)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(l, ',')) AS word FROM stripped WHERE l <> '')
GROUP BY word
