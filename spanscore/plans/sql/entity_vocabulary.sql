WITH mentions AS (
  SELECT record_id, split, lower(u.s.text) AS entity
  FROM annotated_records, unnest(spans) AS u(s)
  WHERE u.s.text IS NOT NULL
)
SELECT split, entity, count(DISTINCT record_id)::BIGINT AS n_records, count(*)::BIGINT AS n_mentions
FROM mentions
GROUP BY split, entity
