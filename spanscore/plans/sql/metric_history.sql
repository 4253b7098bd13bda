SELECT run_id, metric, step, value, logged_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, value DESC) AS rn
  FROM run_metrics
)
WHERE rn = 1
