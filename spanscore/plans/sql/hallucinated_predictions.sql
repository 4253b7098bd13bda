-- with: scored_rows
, items AS (
  SELECT run_id, len(pred_set) AS n_pred,
         len(list_filter(pred_set, lambda x: NOT coalesce(contains(lower(sentence), x), false))) AS n_abs
  FROM scored
)
SELECT run_id, sum(n_pred)::BIGINT AS n_pred_items, sum(n_abs)::BIGINT AS n_absent,
       CASE WHEN sum(n_pred) = 0 THEN NULL ELSE sum(n_abs) / sum(n_pred) END AS absent_share
FROM items
GROUP BY run_id
