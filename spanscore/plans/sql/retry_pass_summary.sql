WITH latest AS (
  SELECT *
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, record_id
                                 ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
    FROM model_responses
  )
  WHERE rn = 1
), pending AS (
  SELECT l.run_id, CASE WHEN r.sentence IS NOT NULL THEN (l.run_id + l.record_id) % 5 + 1 END AS answered
  FROM latest l LEFT JOIN annotated_records r USING (record_id)
  WHERE l.status <> 'ok' OR l.response IS NULL
)
SELECT run_id, pass::INTEGER AS pass, count(*) FILTER (answered >= pass) AS n_sent, count(*) FILTER (answered = pass) AS n_answered,
       count(*) FILTER (answered IS NULL OR answered > pass) AS n_pending
FROM pending, range(1, 4) passes(pass)
GROUP BY run_id, pass
