SELECT record_id, split, sentence FROM annotated_records
