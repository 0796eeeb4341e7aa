-- Non-null lines counted per first field in 10 s / 5 s arrival-time windows.
WITH keyed AS (
  SELECT epoch_us(arrival_ts) // 1000 AS a, split_part(line, ',', 1) AS key
  FROM key_lines WHERE line IS NOT NULL
), windows AS (
  SELECT key, (a - a % 5000) - i * 5000 AS ws FROM keyed, range(2) r(i)
)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS n
FROM windows GROUP BY ALL
