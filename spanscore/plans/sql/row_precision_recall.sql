-- with: scored_rows
SELECT run_id, record_id, n_shared, precision, recall FROM scored
