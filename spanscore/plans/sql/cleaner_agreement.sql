-- with: all_cleaners
, arrays AS (
  SELECT coalesce(strict_list, []::VARCHAR[]) AS s, coalesce(loose_list, []::VARCHAR[]) AS l,
         literal_list AS t, embedded_json AS e
  FROM cleaned
)
SELECT 'strict_list' AS cleaner_a, 'loose_list' AS cleaner_b, count(*)::BIGINT AS n_responses,
       count(*) FILTER (WHERE s IS NOT DISTINCT FROM l)::BIGINT AS n_agree FROM arrays
UNION ALL
SELECT 'strict_list', 'literal_list', count(*), count(*) FILTER (WHERE s IS NOT DISTINCT FROM t) FROM arrays
UNION ALL
SELECT 'strict_list', 'embedded_json', count(*), count(*) FILTER (WHERE s IS NOT DISTINCT FROM e) FROM arrays
UNION ALL
SELECT 'loose_list', 'literal_list', count(*), count(*) FILTER (WHERE l IS NOT DISTINCT FROM t) FROM arrays
UNION ALL
SELECT 'loose_list', 'embedded_json', count(*), count(*) FILTER (WHERE l IS NOT DISTINCT FROM e) FROM arrays
UNION ALL
SELECT 'literal_list', 'embedded_json', count(*), count(*) FILTER (WHERE t IS NOT DISTINCT FROM e) FROM arrays
