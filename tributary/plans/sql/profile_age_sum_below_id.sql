-- Sum of age per (sex, id) for ids below 192; only id and the sum are selected.
SELECT id, sum(age)::BIGINT AS age_sum FROM profile_updates WHERE id < 192 GROUP BY sex, id
