-- Non-empty comma tokens counted per 10 s / 5 s window of arrival time.
WITH tokens AS (
  SELECT epoch_us(arrival_ts) // 1000 AS a, unnest(string_split(line, ',')) AS token
  FROM key_lines WHERE line IS NOT NULL AND line <> ''
), windows AS (
  SELECT token, (a - a % 5000) - i * 5000 AS ws FROM tokens, range(2) r(i) WHERE token <> ''
)
SELECT token, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS n
FROM windows GROUP BY ALL
