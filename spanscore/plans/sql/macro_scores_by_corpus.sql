-- with: scored_rows
SELECT run_id, corpus, count(*)::BIGINT AS n_rows, avg(precision) AS precision, avg(recall) AS recall
FROM scored
WHERE record_id IN (SELECT record_id FROM annotated_records)
GROUP BY run_id, corpus
