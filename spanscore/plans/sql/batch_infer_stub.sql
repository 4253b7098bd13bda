WITH test AS (
  SELECT record_id, sentence, regexp_extract_all(sentence, '[A-Za-z]+') AS tokens
  FROM annotated_records
  WHERE split = 'test'
), guessed AS (
  SELECT record_id, sentence, len(tokens) % 7 AS style,
         list_filter(tokens, lambda t: length(t) >= 7 AND contains(lower(t), 'ti')) AS guesses
  FROM test
)
SELECT record_id,
       CASE WHEN sentence IS NULL THEN NULL
            WHEN style = 0 THEN 'Entities: [' || array_to_string(guesses, ', ') || ']'
            WHEN style = 1 THEN '[' || array_to_string(list_transform(guesses, lambda g: '"' || g || '"'), ',') || ']'
            WHEN style = 2 THEN '[' || array_to_string(list_transform(guesses, lambda g: upper(g)), ', ') || ']'
            ELSE '[' || array_to_string(guesses, ', ') || ']' END AS response
FROM guessed
