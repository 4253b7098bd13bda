WITH live AS (
  SELECT run_id, run_name FROM tracker_runs WHERE run_kind = 'inference' AND NOT deleted
), chosen AS (
  SELECT coalesce(min(run_id) FILTER (WHERE run_name = 'baseline'), min(run_id)) AS run_id FROM live
), latest AS (
  SELECT record_id, response
  FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
                                 ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
    FROM model_responses
    WHERE run_id = (SELECT run_id FROM chosen)
  )
  WHERE rn = 1
), train AS (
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
  SELECT record_id, sentence, spans FROM annotated_records WHERE split = 'test'
), fitted AS (
  SELECT record_id, list(DISTINCT token) AS pred_set
  FROM (SELECT record_id, lower(u.t) AS token
        FROM test, unnest(regexp_extract_all(sentence, '[A-Za-z]+')) AS u(t))
  JOIN lexicon USING (token)
  GROUP BY record_id
), base AS (
  SELECT record_id, response,
         regexp_extract(response, '^\[([^\]]+)\](?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS body
  FROM latest
), rows AS (
  SELECT list_distinct(list_transform(
           coalesce(CASE WHEN b.response IS NULL THEN NULL
                         WHEN b.body = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(b.body, ',[ \t\n\x{0B}\f\r]*') END, []::VARCHAR[]),
           lambda x: lower(coalesce(x, 'none')))) AS base_set,
         coalesce(f.pred_set, []::VARCHAR[]) AS fit_set,
         list_distinct(list_transform(
           coalesce(list_transform(t.spans, lambda s: s.text), []::VARCHAR[]),
           lambda x: lower(coalesce(x, 'none')))) AS gold_set
  FROM test t
  LEFT JOIN base b USING (record_id)
  LEFT JOIN fitted f USING (record_id)
), per_model AS (
  SELECT 'baseline' AS model, base_set AS pred_set, gold_set FROM rows
  UNION ALL
  SELECT 'fitted' AS model, fit_set AS pred_set, gold_set FROM rows
)
SELECT model, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN len(pred_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(pred_set) END)
         AS precision,
       avg(CASE WHEN len(gold_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(gold_set) END)
         AS recall
FROM per_model
GROUP BY model
