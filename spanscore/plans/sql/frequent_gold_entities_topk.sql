WITH mentions AS (
  SELECT record_id, lower(u.s.text) AS entity
  FROM annotated_records, unnest(spans) AS u(s)
  WHERE u.s.text IS NOT NULL AND split = 'train'
), counted AS (
  SELECT entity, count(DISTINCT record_id)::BIGINT AS n_records
  FROM mentions
  GROUP BY entity
)
SELECT (row_number() OVER (ORDER BY n_records DESC, entity ASC))::INTEGER AS rank, entity, n_records
FROM counted
ORDER BY n_records DESC, entity ASC
LIMIT 20
