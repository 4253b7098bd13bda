WITH calls AS (
  SELECT DISTINCT ON (response_id) response_id, record_id, endpoint, status, requested_at, response,
         regexp_extract(response, '^\[([^\]]+)\](?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS body,
         regexp_extract(response, '\[[^\n]*?\]', 0) AS candidate
  FROM model_responses
), cleaned AS (
  SELECT response_id, record_id, endpoint, status, requested_at, response,
    CASE WHEN response IS NULL THEN NULL
         WHEN body = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(body, ',[ \t\n\x{0B}\f\r]*') END AS strict_list,
    CASE WHEN response IS NULL THEN NULL
         WHEN body = '' THEN []::VARCHAR[]
         ELSE list_transform(
                CASE WHEN contains(body, ',') THEN regexp_split_to_array(body, ',[ \t\n\x{0B}\f\r]*')
                     ELSE regexp_split_to_array(body, '[ \t\n\x{0B}\f\r]+') END,
                lambda x: replace(x, '''', '')) END AS loose_list,
    CASE WHEN regexp_matches(response,
           '^[ \t\n\x{0B}\f\r]*\[[ \t\n\x{0B}\f\r]*(?:(?:"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'')[ \t\n\x{0B}\f\r]*,[ \t\n\x{0B}\f\r]*)*(?:(?:"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'')[ \t\n\x{0B}\f\r]*)?\][ \t\n\x{0B}\f\r]*$')
         THEN list_transform(regexp_extract_all(response, '"(?:[^"\\\n]|\\.)*"|''(?:[^''\\\n]|\\.)*'''),
                             lambda x: regexp_replace(x[2:-2], '\\(.)', '\1', 'g'))
         ELSE []::VARCHAR[] END AS literal_list,
    CASE WHEN candidate = '' OR candidate IS NULL OR NOT json_valid(candidate)
              OR regexp_matches(candidate, ',[ \t\n\r]*\]$')
         THEN []::VARCHAR[]
         ELSE json_transform(candidate, '["VARCHAR"]') END AS embedded_json
  FROM calls
)
