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
), stats AS (
  SELECT w.token, count(*) AS n_ex, count(g.token) AS n_gold
  FROM words w LEFT JOIN gold g USING (record_id, token)
  GROUP BY w.token
), ks AS (
  SELECT unnest(range(1, 10)) AS k
), test AS (
  SELECT record_id, sentence, spans FROM annotated_records WHERE split = 'test'
), test_words AS (
  SELECT DISTINCT record_id, lower(u.t) AS token
  FROM test, unnest(regexp_extract_all(sentence, '[A-Za-z]+')) AS u(t)
), predicted AS (
  SELECT ks.k, w.record_id, list(w.token) AS pred_set
  FROM ks JOIN test_words w ON TRUE JOIN stats s USING (token)
  WHERE s.n_gold > 0 AND s.n_gold * 10 >= ks.k * s.n_ex
  GROUP BY ks.k, w.record_id
), gold_sets AS (
  SELECT record_id,
         list_sort(list_distinct(list_transform(
           coalesce(list_transform(spans, lambda s: s.text), []::VARCHAR[]),
           lambda x: lower(coalesce(x, 'none'))))) AS gold_set
  FROM test
), scored AS (
  SELECT ks.k, coalesce(p.pred_set, []::VARCHAR[]) AS pred_set, g.gold_set
  FROM ks JOIN gold_sets g ON TRUE
  LEFT JOIN predicted p ON p.k = ks.k AND p.record_id = g.record_id
), sizes AS (
  SELECT ks.k, count(s.token) AS lexicon_size
  FROM ks LEFT JOIN stats s ON s.n_gold > 0 AND s.n_gold * 10 >= ks.k * s.n_ex
  GROUP BY ks.k
)
SELECT (sc.k / 10.0)::DOUBLE AS threshold, sz.lexicon_size::BIGINT AS lexicon_size, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN len(pred_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(pred_set) END)
         AS precision,
       avg(CASE WHEN len(gold_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(gold_set) END)
         AS recall
FROM scored sc JOIN sizes sz USING (k)
GROUP BY sc.k, sz.lexicon_size
