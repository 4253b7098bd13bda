-- with: scored_rows
, live AS (
  SELECT run_id, run_name FROM tracker_runs WHERE run_kind = 'inference' AND NOT deleted
), picked AS (
  SELECT coalesce(min(run_id) FILTER (WHERE run_name = 'baseline'), min(run_id)) AS a,
         min(run_id) FILTER (WHERE starts_with(run_name, 'finetuned')) AS b_named,
         max(run_id) AS last
  FROM live
), pair AS (
  SELECT a, CASE WHEN b_named IS NOT NULL AND b_named <> a THEN b_named ELSE last END AS b FROM picked
), sides AS (
  SELECT run_id, record_id, precision, recall,
         CASE WHEN n_pred * n_gold = 0 THEN 0::HUGEINT ELSE (n_shared * (n_pred + n_gold))::HUGEINT END AS num,
         CASE WHEN n_pred * n_gold = 0 THEN 1::HUGEINT ELSE (n_pred * n_gold)::HUGEINT END AS den
  FROM scored
), deltas AS (
  SELECT y.precision - x.precision AS dp, y.recall - x.recall AS dr,
         CASE WHEN y.num * x.den > x.num * y.den THEN 'better'
              WHEN y.num * x.den < x.num * y.den THEN 'worse' ELSE 'same' END AS outcome
  FROM sides x JOIN sides y USING (record_id)
  WHERE x.run_id = (SELECT a FROM pair) AND y.run_id = (SELECT b FROM pair)
)
SELECT count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE outcome = 'better')::BIGINT AS n_better,
       count(*) FILTER (WHERE outcome = 'worse')::BIGINT AS n_worse,
       count(*) FILTER (WHERE outcome = 'same')::BIGINT AS n_same,
       avg(dp) AS mean_delta_precision, stddev_samp(dp) / sqrt(count(*)) AS se_delta_precision,
       avg(dr) AS mean_delta_recall, stddev_samp(dr) / sqrt(count(*)) AS se_delta_recall
FROM deltas
