WITH test AS (
  SELECT record_id, sentence, spans, regexp_extract_all(sentence, '[A-Za-z]+') AS tokens
  FROM annotated_records
  WHERE split = 'test'
), guessed AS (
  SELECT *, len(tokens) % 7 AS style,
         list_filter(tokens, lambda t: length(t) >= 7 AND contains(lower(t), 'ti')) AS guesses
  FROM test
), answered AS (
  SELECT spans,
         CASE WHEN sentence IS NULL THEN NULL
              WHEN style = 0 THEN 'Entities: [' || array_to_string(guesses, ', ') || ']'
              WHEN style = 1 THEN '[' || array_to_string(list_transform(guesses, lambda g: '"' || g || '"'), ',') || ']'
              WHEN style = 2 THEN '[' || array_to_string(list_transform(guesses, lambda g: upper(g)), ', ') || ']'
              ELSE '[' || array_to_string(guesses, ', ') || ']' END AS response
  FROM guessed
), cleaned AS (
  SELECT spans, response,
         regexp_extract(response, '^\[([^\]]+)\](?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS body
  FROM answered
), sets AS (
  SELECT list_sort(list_distinct(list_transform(
           coalesce(CASE WHEN response IS NULL THEN NULL
                         WHEN body = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(body, ',\s*') END, []::VARCHAR[]),
           lambda x: lower(coalesce(x, 'none'))))) AS pred_set,
         list_sort(list_distinct(list_transform(
           coalesce(list_transform(spans, lambda s: s.text), []::VARCHAR[]),
           lambda x: lower(coalesce(x, 'none'))))) AS gold_set
  FROM cleaned
), scored AS (
  SELECT CASE WHEN len(pred_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(pred_set) END AS p,
         CASE WHEN len(gold_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(gold_set) END AS r
  FROM sets
)
SELECT count(*)::BIGINT AS n_rows, avg(p) AS precision, avg(r) AS recall
FROM scored
