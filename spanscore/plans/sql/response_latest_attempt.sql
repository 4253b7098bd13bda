SELECT run_id, record_id, response_id, attempt, status, response
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, record_id
                               ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
  FROM model_responses
)
WHERE rn = 1
