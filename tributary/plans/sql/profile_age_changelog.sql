-- Retract/add changelog of the per-(sex, id) age sum in seq order.
WITH sums AS (
  SELECT seq, id,
         sum(age) OVER (PARTITION BY sex, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS new,
         row_number() OVER (PARTITION BY sex, id ORDER BY seq) AS pos
  FROM profile_updates WHERE id < 192
), with_old AS (
  SELECT *, lag(new) OVER (PARTITION BY sex, id ORDER BY seq) AS old
  FROM (SELECT s.*, p.sex FROM sums s JOIN profile_updates p USING (seq))
)
SELECT seq, 1 AS change_no, true AS is_add, id, new AS age_sum FROM with_old WHERE pos = 1
UNION ALL
SELECT seq, 1, false, id, old FROM with_old WHERE pos > 1 AND new IS DISTINCT FROM old
UNION ALL
SELECT seq, 2, true, id, new FROM with_old WHERE pos > 1 AND new IS DISTINCT FROM old
