WITH events AS (
  SELECT DISTINCT ON (run_id, seq) * FROM training_events
)
SELECT run_id,
       count(*)::BIGINT AS n_events,
       min(emitted_at) AS first_at,
       max(emitted_at) AS last_at,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(emitted_at) > 3600000000)::BIGINT AS n_late
FROM events
GROUP BY run_id
