WITH latest AS (
  SELECT *
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, record_id
                                 ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
    FROM model_responses
  )
  WHERE rn = 1
), attempts AS (
  SELECT run_id, record_id, count(DISTINCT response_id)::BIGINT AS attempts
  FROM model_responses
  GROUP BY run_id, record_id
)
SELECT l.run_id, l.record_id,
       CASE WHEN l.status = 'ok' THEN 'empty' ELSE l.status END AS last_status,
       a.attempts
FROM latest l JOIN attempts a USING (run_id, record_id)
WHERE l.status <> 'ok' OR l.response IS NULL
