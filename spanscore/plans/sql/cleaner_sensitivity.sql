-- with: all_cleaners
, latest AS (
  SELECT run_id, record_id, response_id
  FROM (
    SELECT run_id, record_id, response_id,
           row_number() OVER (PARTITION BY run_id, record_id
                              ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
    FROM model_responses
  )
  WHERE rn = 1
), own AS (
  SELECT run_id,
         CASE WHEN params['cleaner'] IN ('strict_list', 'loose_list', 'literal_list', 'embedded_json')
              THEN params['cleaner'] ELSE 'strict_list' END AS cleaner
  FROM tracker_runs
), gold AS (
  SELECT record_id,
         list_sort(list_distinct(list_transform(coalesce(list_transform(spans, lambda s: s.text), []::VARCHAR[]),
                                                lambda x: lower(coalesce(x, 'none'))))) AS gold_set
  FROM annotated_records
), four AS (
  SELECT l.run_id, coalesce(g.gold_set, []::VARCHAR[]) AS gold_set,
         unnest(['strict_list', 'loose_list', 'literal_list', 'embedded_json']) AS cleaner,
         unnest([c.strict_list, c.loose_list, c.literal_list, c.embedded_json]) AS predictions
  FROM latest l JOIN cleaned c USING (response_id) LEFT JOIN gold g ON g.record_id = l.record_id
), sets AS (
  SELECT run_id, cleaner, gold_set,
         list_distinct(list_transform(coalesce(predictions, []::VARCHAR[]), lambda x: lower(coalesce(x, 'none'))))
           AS pred_set
  FROM four
)
SELECT s.run_id, s.cleaner, s.cleaner = coalesce(o.cleaner, 'strict_list') AS is_run_cleaner,
       count(*)::BIGINT AS n_rows,
       avg(CASE WHEN len(pred_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(pred_set) END)
         AS precision,
       avg(CASE WHEN len(gold_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(gold_set) END)
         AS recall
FROM sets s LEFT JOIN own o USING (run_id)
GROUP BY s.run_id, s.cleaner, o.cleaner
