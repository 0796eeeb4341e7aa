-- Longest match per start of the three-stage pattern over trimmed key-line events, in (time, msg_id)
-- order after dropping events older than the arrival-order watermark.
WITH parts AS (
  SELECT msg_id, arrival_ts, string_split(line, ',') AS f
  FROM key_lines
  WHERE line IS NOT NULL AND line <> '' AND NOT contains(line, '-')
), trimmed AS (
  SELECT msg_id, arrival_ts,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tf,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cf
  FROM parts WHERE len(f) >= 3
), events AS (
  SELECT msg_id, arrival_ts, id, TRY_CAST(tf AS BIGINT) AS time, TRY_CAST(cf AS BIGINT) AS count
  FROM trimmed WHERE regexp_full_match(tf, '[0-9]+') AND regexp_full_match(cf, '[0-9]+')
), marked AS (
  SELECT *, max(time) OVER (ORDER BY arrival_ts, msg_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM events WHERE time IS NOT NULL AND count IS NOT NULL
), seq AS (
  SELECT msg_id, id, time, count,
         row_number() OVER (ORDER BY time, msg_id) - 1 AS pos,
         sum(CASE WHEN contains(id, 'a') THEN 1 ELSE 0 END)
           OVER (ORDER BY time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ends
  FROM marked WHERE wm IS NULL OR time >= wm
), matches AS (
  SELECT s.msg_id AS start_msg_id, CAST(r.k AS INTEGER) AS k, e.msg_id AS end_msg_id, s.id, s.time, s.count
  FROM seq s
  JOIN seq m ON m.pos = s.pos + 1 AND m.count > 2
  JOIN range(2, 5) r(k) ON true
  JOIN seq e ON contains(e.id, 'a') AND e.ends = m.ends + r.k
  WHERE s.id = 'a'
)
SELECT start_msg_id, k, end_msg_id, id, time, count FROM (
  SELECT *, row_number() OVER (PARTITION BY start_msg_id ORDER BY k DESC) AS rk FROM matches
) WHERE rk = 1
