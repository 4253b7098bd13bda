-- with: scored_rows
, macro AS (
  SELECT run_id, count(*)::BIGINT AS n_rows, avg(precision) AS precision, avg(recall) AS recall
  FROM scored
  GROUP BY run_id
)
SELECT r.run_id, r.experiment, r.run_name, r.model_name, c.cleaner,
       coalesce(m.n_rows, 0)::BIGINT AS n_rows, m.precision, m.recall
FROM tracker_runs r
JOIN run_cleaner c USING (run_id)
LEFT JOIN macro m USING (run_id)
WHERE r.run_kind = 'inference' AND NOT r.deleted
