-- Versions of each profile: a row opens one if its content differs from the user's row before.
WITH marked AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS name_before, lag(age) OVER w AS age_before,
         lag(sex) OVER w AS sex_before
  FROM profile_updates WINDOW w AS (PARTITION BY id ORDER BY seq)
), opened AS (
  SELECT * FROM marked WHERE n = 1 OR name IS DISTINCT FROM name_before OR age IS DISTINCT FROM age_before
                          OR sex IS DISTINCT FROM sex_before
)
SELECT id, row_number() OVER w AS version, name, age, sex, seq AS valid_from, lead(seq) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY id ORDER BY seq)
