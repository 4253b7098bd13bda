WITH rows AS (
  SELECT DISTINCT run_id, metric, value, step, logged_at FROM run_metrics
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, value DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, metric) AS n
  FROM rows
)
SELECT run_id, metric, value, step AS last_step, n::BIGINT AS n_logged
FROM ranked
WHERE rn = 1
