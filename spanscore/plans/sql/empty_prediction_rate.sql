-- with: scored_rows
SELECT run_id, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE len(pred_set) = 0)::BIGINT AS n_empty,
       count(*) FILTER (WHERE len(pred_set) = 0) / count(*) AS empty_share
FROM scored
GROUP BY run_id
