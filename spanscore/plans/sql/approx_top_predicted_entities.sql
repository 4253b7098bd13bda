-- with: scored_rows
, counted AS (
  SELECT entity, count(*)::BIGINT AS est_count
  FROM (SELECT unnest(pred_set) AS entity FROM scored)
  GROUP BY entity
)
SELECT (row_number() OVER (ORDER BY est_count DESC, entity ASC))::INTEGER AS rank, entity, est_count
FROM counted
ORDER BY est_count DESC, entity ASC
LIMIT 20
