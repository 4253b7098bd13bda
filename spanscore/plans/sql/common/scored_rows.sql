WITH latest AS (
  SELECT run_id, record_id, response
  FROM (
    SELECT run_id, record_id, response,
           row_number() OVER (PARTITION BY run_id, record_id
                              ORDER BY attempt DESC, requested_at DESC, response_id DESC) AS rn
    FROM model_responses
  )
  WHERE rn = 1
), run_cleaner AS (
  SELECT run_id,
         CASE WHEN params['cleaner'] IN ('strict_list', 'loose_list', 'literal_list', 'embedded_json')
              THEN params['cleaner'] ELSE 'strict_list' END AS cleaner
  FROM tracker_runs
), calls AS (
  SELECT l.run_id, l.record_id, l.response, coalesce(c.cleaner, 'strict_list') AS cleaner,
         regexp_extract(l.response, '^\[([^\]]+)\](?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS body,
         regexp_extract(l.response, '\[[^\n]*?\]', 0) AS candidate
  FROM latest l LEFT JOIN run_cleaner c USING (run_id)
), cleaned AS (
  SELECT run_id, record_id,
    CASE cleaner
      WHEN 'loose_list' THEN
        CASE WHEN response IS NULL THEN NULL
             WHEN body = '' THEN []::VARCHAR[]
             ELSE list_transform(
                    CASE WHEN contains(body, ',') THEN regexp_split_to_array(body, ',[ \t\n\x{0B}\f\r]*')
                         ELSE regexp_split_to_array(body, '[ \t\n\x{0B}\f\r]+') END,
                    lambda x: replace(x, '''', '')) END
      WHEN 'literal_list' THEN
        CASE WHEN regexp_matches(response,
               '^[ \t\n\x{0B}\f\r]*\[[ \t\n\x{0B}\f\r]*(?:(?:"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'')[ \t\n\x{0B}\f\r]*,[ \t\n\x{0B}\f\r]*)*(?:(?:"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'')[ \t\n\x{0B}\f\r]*)?\][ \t\n\x{0B}\f\r]*$')
             THEN list_transform(regexp_extract_all(response, '"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'''),
                                 lambda x: regexp_replace(x[2:-2], '\\(.)', '\1', 'g'))
             ELSE []::VARCHAR[] END
      WHEN 'embedded_json' THEN
        CASE WHEN candidate = '' OR NOT json_valid(candidate) OR regexp_matches(candidate, ',[ \t\n\r]*\]$')
             THEN []::VARCHAR[]
             ELSE json_transform(candidate, '["VARCHAR"]') END
      ELSE
        CASE WHEN response IS NULL THEN NULL
             WHEN body = '' THEN []::VARCHAR[]
             ELSE regexp_split_to_array(body, ',[ \t\n\x{0B}\f\r]*') END
    END AS predictions
  FROM calls
), gold AS (
  SELECT record_id, sentence, corpus,
         list_sort(list_distinct(list_transform(coalesce(list_transform(spans, lambda s: s.text), []::VARCHAR[]),
                                                lambda x: lower(coalesce(x, 'none'))))) AS gold_set
  FROM annotated_records
), sets AS (
  SELECT c.run_id, c.record_id, g.sentence, g.corpus,
         list_sort(list_distinct(list_transform(coalesce(c.predictions, []::VARCHAR[]),
                                                lambda x: lower(coalesce(x, 'none'))))) AS pred_set,
         coalesce(g.gold_set, []::VARCHAR[]) AS gold_set
  FROM cleaned c LEFT JOIN gold g USING (record_id)
), scored AS (
  SELECT *, len(list_intersect(pred_set, gold_set))::BIGINT AS n_shared,
         len(pred_set)::BIGINT AS n_pred, len(gold_set)::BIGINT AS n_gold,
         CASE WHEN len(pred_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(pred_set) END
           AS precision,
         CASE WHEN len(gold_set) = 0 THEN 0.0 ELSE len(list_intersect(pred_set, gold_set)) / len(gold_set) END
           AS recall
  FROM sets
)
