WITH calls AS (
  SELECT DISTINCT ON (response_id) * FROM model_responses
)
SELECT run_id,
       count(*)::BIGINT AS n_calls,
       count(*) FILTER (WHERE status <> 'ok')::BIGINT AS n_failed,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM calls
GROUP BY run_id
