WITH normalized AS (
  SELECT record_id, split, sentence, lower(regexp_replace(regexp_replace(sentence, '^[ \t\n]+|[ \t\n]+$', '', 'g'), '[ \t\n]+', ' ', 'g')) AS norm
  FROM annotated_records
), train AS (
  SELECT norm, count(*)::BIGINT AS n_train_matches, min(record_id) AS first_train_id
  FROM normalized
  WHERE split = 'train' AND norm IS NOT NULL
  GROUP BY norm
)
SELECT t.record_id, train.n_train_matches, train.first_train_id
FROM normalized t JOIN train USING (norm)
WHERE t.split = 'test' AND t.sentence IS NOT NULL
