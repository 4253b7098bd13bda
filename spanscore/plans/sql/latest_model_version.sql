WITH wanted AS (
  SELECT DISTINCT model_name FROM tracker_runs
  UNION
  SELECT 'absent-model'
), best AS (
  SELECT model_name, max(TRY_CAST(regexp_replace(version, '^\s+|\s+$', '', 'g') AS BIGINT)) AS v
  FROM model_versions
  GROUP BY model_name
)
SELECT w.model_name, greatest(coalesce(b.v, 1), 1)::BIGINT AS latest_version
FROM wanted w LEFT JOIN best b USING (model_name)
