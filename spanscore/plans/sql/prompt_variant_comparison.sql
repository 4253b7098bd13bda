-- with: scored_rows
, pooled AS (
  SELECT s.*, r.prompt_id
  FROM scored s JOIN tracker_runs r USING (run_id)
  WHERE r.run_kind = 'inference' AND NOT r.deleted AND r.prompt_id IS NOT NULL
)
SELECT p.prompt_id, t.name, t.version, count(DISTINCT p.run_id)::BIGINT AS n_runs, count(*)::BIGINT AS n_rows,
       avg(p.precision) AS precision, avg(p.recall) AS recall
FROM pooled p LEFT JOIN prompt_templates t USING (prompt_id)
GROUP BY p.prompt_id, t.name, t.version
