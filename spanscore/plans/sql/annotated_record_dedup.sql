WITH normalized AS (
  SELECT record_id, lower(regexp_replace(regexp_replace(sentence, '^[ \t\n]+|[ \t\n]+$', '', 'g'), '[ \t\n]+', ' ', 'g')) AS norm
  FROM annotated_records
)
SELECT min(record_id) AS record_id, norm AS norm_sentence, count(*)::BIGINT AS n_copies
FROM normalized
GROUP BY norm, CASE WHEN norm IS NULL THEN record_id END
