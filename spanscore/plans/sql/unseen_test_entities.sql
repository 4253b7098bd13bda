WITH mentions AS (
  SELECT record_id, split, lower(u.s.text) AS entity
  FROM annotated_records, unnest(spans) AS u(s)
  WHERE u.s.text IS NOT NULL
)
SELECT entity, count(DISTINCT record_id)::BIGINT AS n_test_records
FROM mentions
WHERE split = 'test'
  AND entity NOT IN (SELECT entity FROM mentions WHERE split = 'train')
GROUP BY entity
