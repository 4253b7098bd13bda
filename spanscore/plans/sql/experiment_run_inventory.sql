SELECT experiment,
       count(*) FILTER (WHERE NOT deleted)::BIGINT AS n_live,
       count(*) FILTER (WHERE deleted)::BIGINT AS n_deleted,
       count(*) FILTER (WHERE NOT deleted AND run_kind = 'inference')::BIGINT AS n_inference,
       count(*) FILTER (WHERE NOT deleted AND run_kind = 'finetune')::BIGINT AS n_finetune,
       min(started_at) FILTER (WHERE NOT deleted) AS first_started,
       max(started_at) FILTER (WHERE NOT deleted) AS last_started
FROM tracker_runs
GROUP BY experiment
