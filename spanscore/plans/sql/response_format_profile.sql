-- with: all_cleaners
, flags AS (
  SELECT endpoint, response IS NULL AS is_null,
         coalesce(len(strict_list) > 0, false) AS strict_ok,
         coalesce(len(loose_list) > 0, false) AS loose_ok,
         coalesce(len(literal_list) > 0, false) AS literal_ok,
         coalesce(len(embedded_json) > 0, false) AS embedded_ok
  FROM cleaned
  WHERE status = 'ok'
)
SELECT endpoint, is_null, strict_ok, loose_ok, literal_ok, embedded_ok, count(*)::BIGINT AS n_calls
FROM flags
GROUP BY ALL
