WITH chosen AS (
  SELECT experiment FROM tracker_runs
  GROUP BY experiment
  ORDER BY count(*) DESC, experiment ASC
  LIMIT 1
), live AS (
  SELECT run_id, run_name FROM tracker_runs
  WHERE experiment = (SELECT experiment FROM chosen) AND NOT deleted
), latest AS (
  SELECT run_id, metric, value
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, logged_at DESC, value DESC) AS rn
    FROM run_metrics
    WHERE metric IN ('precision', 'recall')
  )
  WHERE rn = 1
)
SELECT l.run_id, l.run_name, p.value AS precision, r.value AS recall
FROM live l
LEFT JOIN latest p ON p.run_id = l.run_id AND p.metric = 'precision'
LEFT JOIN latest r ON r.run_id = l.run_id AND r.metric = 'recall'
