WITH calls AS (
  SELECT DISTINCT ON (response_id) * FROM model_responses
)
SELECT endpoint,
       to_timestamp((epoch_us(requested_at) // 3600000000) * 3600) AS hour,
       count(*)::BIGINT AS n_calls,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(output_tokens), 0) / 3600.0 AS tokens_per_second
FROM calls
GROUP BY endpoint, hour
