-- with: scored_rows
, items AS (
  SELECT run_id, unnest(gold_set) AS entity, pred_set FROM scored
)
SELECT run_id, entity,
       count(*) FILTER (WHERE NOT list_contains(pred_set, entity))::BIGINT AS n_missed,
       count(*)::BIGINT AS n_gold
FROM items
GROUP BY run_id, entity
HAVING count(*) FILTER (WHERE NOT list_contains(pred_set, entity)) > 0
