-- Sum of age per id for ids below 192.
SELECT id, sum(age)::BIGINT AS age_sum FROM profile_updates WHERE id < 192 GROUP BY id
