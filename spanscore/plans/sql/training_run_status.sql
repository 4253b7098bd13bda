WITH events AS (
  SELECT DISTINCT run_id, seq, event_type FROM training_events
)
SELECT run_id,
       CASE WHEN bool_or(contains(event_type, 'FAILED') OR contains(event_type, 'EXCEPTION')) THEN 'failed'
            WHEN arg_max(event_type, seq) = 'COMPLETED' THEN 'completed'
            ELSE 'running' END AS status,
       arg_max(event_type, seq) AS last_event_type,
       count(DISTINCT seq)::BIGINT AS n_events
FROM events
GROUP BY run_id
