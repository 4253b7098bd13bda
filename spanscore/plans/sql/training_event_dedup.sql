SELECT DISTINCT ON (run_id, seq) run_id, seq, event_type, emitted_at, received_at, detail
FROM training_events
