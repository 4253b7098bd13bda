WITH ended AS (
  SELECT run_id, min(emitted_at) AS ended_at
  FROM training_events
  WHERE event_type = 'COMPLETED' OR contains(event_type, 'FAILED') OR contains(event_type, 'EXCEPTION')
  GROUP BY run_id
), waited AS (
  SELECT run_id, emitted_at, ended_at, lead(emitted_at) OVER (PARTITION BY run_id ORDER BY emitted_at) AS resumed_at
  FROM (SELECT DISTINCT run_id, emitted_at FROM training_events) LEFT JOIN ended USING (run_id)
)
SELECT run_id, emitted_at AS silent_since, resumed_at
FROM waited
WHERE (ended_at IS NULL OR emitted_at < ended_at)
  AND epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM training_events))) - epoch_us(emitted_at) > 3000000000
