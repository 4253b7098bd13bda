-- with: scored_rows
SELECT run_id, count(*)::BIGINT AS n_rows, avg(precision) AS precision, avg(recall) AS recall
FROM scored
GROUP BY run_id
