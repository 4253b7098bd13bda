-- with: all_cleaners
, hot AS (
  SELECT record_id FROM model_responses
  GROUP BY record_id
  ORDER BY count(DISTINCT response_id) DESC, record_id ASC
  LIMIT 1
), gold AS (
  SELECT list_sort(list_distinct(list_transform(coalesce(list_transform(spans, lambda s: s.text), []::VARCHAR[]),
                                                lambda x: lower(coalesce(x, 'none'))))) AS gold_set
  FROM annotated_records
  WHERE record_id = (SELECT record_id FROM hot)
), hot_calls AS (
  SELECT endpoint, status,
         DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER) AS day,
         list_sort(list_distinct(list_transform(literal_list, lambda x: lower(coalesce(x, 'none'))))) AS pred_set
  FROM cleaned
  WHERE record_id = (SELECT record_id FROM hot)
)
SELECT endpoint, day, count(*)::BIGINT AS n_calls, count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok,
       count(*) FILTER (WHERE status = 'ok' AND pred_set = coalesce((SELECT gold_set FROM gold), []::VARCHAR[]))::BIGINT
         AS n_match
FROM hot_calls
GROUP BY endpoint, day
