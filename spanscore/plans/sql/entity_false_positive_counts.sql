-- with: scored_rows
, items AS (
  SELECT run_id, unnest(pred_set) AS entity, gold_set FROM scored
)
SELECT run_id, entity,
       count(*) FILTER (WHERE NOT list_contains(gold_set, entity))::BIGINT AS n_false,
       count(*)::BIGINT AS n_predicted
FROM items
GROUP BY run_id, entity
HAVING count(*) FILTER (WHERE NOT list_contains(gold_set, entity)) > 0
