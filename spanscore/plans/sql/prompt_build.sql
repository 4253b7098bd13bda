SELECT record_id, (SELECT text FROM prompt_templates WHERE prompt_id = 101) || sentence AS prompt
FROM annotated_records
WHERE split = 'test'
