SELECT split, count(*)::BIGINT AS n_rows
FROM annotated_records
GROUP BY split
