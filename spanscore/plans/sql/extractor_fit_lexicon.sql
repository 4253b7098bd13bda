WITH train AS (
  SELECT record_id, sentence, spans FROM annotated_records
  WHERE split = 'train' AND sentence IS NOT NULL
), words AS (
  SELECT DISTINCT record_id, lower(u.t) AS token
  FROM train, unnest(regexp_extract_all(sentence, '[A-Za-z]+')) AS u(t)
), gold AS (
  SELECT DISTINCT record_id, lower(u.s.text) AS token
  FROM train, unnest(spans) AS u(s)
  WHERE u.s.text IS NOT NULL
)
SELECT w.token, count(*)::BIGINT AS n_examples, count(g.token)::BIGINT AS n_gold
FROM words w LEFT JOIN gold g USING (record_id, token)
GROUP BY w.token
HAVING count(g.token) > 0 AND count(g.token) * 2 >= count(*)
