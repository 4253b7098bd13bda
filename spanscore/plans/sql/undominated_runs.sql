-- with: scored_rows
, macro AS (
  SELECT run_id, count(*) AS n_rows, avg(precision) AS precision, avg(recall) AS recall
  FROM scored
  GROUP BY run_id
), usage AS (
  SELECT run_id, avg(latency_ms) FILTER (status = 'ok') AS mean_latency_ms,
         sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS tokens
  FROM (SELECT DISTINCT response_id, run_id, status, latency_ms, input_tokens, output_tokens FROM model_responses)
  GROUP BY run_id
), measured AS (
  SELECT run_id, m.precision, m.recall, u.mean_latency_ms, u.tokens / m.n_rows AS tokens_per_row,
         round(m.precision, 6) AS p, round(m.recall, 6) AS r, round(u.mean_latency_ms, 6) AS l, round(u.tokens / m.n_rows, 6) AS t
  FROM tracker_runs JOIN macro m USING (run_id) JOIN usage u USING (run_id)
  WHERE run_kind = 'inference' AND NOT deleted AND u.mean_latency_ms IS NOT NULL
)
SELECT run_id, precision, recall, mean_latency_ms, tokens_per_row
FROM measured a
WHERE NOT EXISTS (FROM measured b WHERE b.p >= a.p AND b.r >= a.r AND b.l <= a.l AND b.t <= a.t
                                    AND (b.p > a.p OR b.r > a.r OR b.l < a.l OR b.t < a.t))
