-- Per key, least(0, smallest non-null value so far) in seq order.
SELECT seq, key, value,
       least(0, coalesce(min(value) OVER (PARTITION BY key ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) AS state_min
FROM keyed_values
