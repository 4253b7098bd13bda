WITH versions AS (
  SELECT DISTINCT ON (model_name, version) * FROM model_versions
), events AS (
  SELECT DISTINCT run_id, seq, event_type FROM training_events
), status AS (
  SELECT run_id,
         CASE WHEN bool_or(contains(event_type, 'FAILED') OR contains(event_type, 'EXCEPTION')) THEN 'failed'
              WHEN arg_max(event_type, seq) = 'COMPLETED' THEN 'completed'
              ELSE 'running' END AS run_status
  FROM events
  GROUP BY run_id
)
SELECT v.model_name, v.version,
       TRY_CAST(regexp_replace(v.version, '^\s+|\s+$', '', 'g') AS BIGINT) AS version_number,
       v.stage, v.source_run_id, r.experiment, r.run_name, s.run_status
FROM versions v
LEFT JOIN tracker_runs r ON r.run_id = v.source_run_id
LEFT JOIN status s ON s.run_id = v.source_run_id
