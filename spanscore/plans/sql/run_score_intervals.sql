-- with: scored_rows
SELECT run_id, count(*)::BIGINT AS n_rows,
       avg(precision) AS precision, stddev_samp(precision) / sqrt(count(*)) AS precision_se,
       avg(recall) AS recall, stddev_samp(recall) / sqrt(count(*)) AS recall_se
FROM scored
GROUP BY run_id
