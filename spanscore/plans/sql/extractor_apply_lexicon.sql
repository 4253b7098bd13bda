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
), lexicon AS (
  SELECT w.token
  FROM words w LEFT JOIN gold g USING (record_id, token)
  GROUP BY w.token
  HAVING count(g.token) > 0 AND count(g.token) * 2 >= count(*)
), test AS (
  SELECT record_id, regexp_extract_all(sentence, '[A-Za-z]+') AS tokens
  FROM annotated_records
  WHERE split = 'test'
), positioned AS (
  SELECT record_id, unnest(tokens) AS t, unnest(range(len(tokens))) AS pos
  FROM test
), first_seen AS (
  SELECT record_id, lower(t) AS token, min(pos) AS pos
  FROM positioned
  GROUP BY record_id, lower(t)
), hits AS (
  SELECT f.record_id, f.token, f.pos FROM first_seen f JOIN lexicon USING (token)
)
SELECT t.record_id,
       '[' || coalesce(string_agg('"' || h.token || '"', ',' ORDER BY h.pos), '') || ']' AS response
FROM test t LEFT JOIN hits h USING (record_id)
GROUP BY t.record_id
