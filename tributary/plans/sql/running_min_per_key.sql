-- Per key, the smallest non-null value so far in seq order.
SELECT seq, key, value,
       min(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min
FROM keyed_values
