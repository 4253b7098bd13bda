WITH per_record AS (
  SELECT corpus,
         coalesce(len(list_filter(spans, lambda x: x.text IS NOT NULL)), 0) AS n_spans,
         coalesce(len(list_filter(spans, lambda x: x.text IS NOT NULL
                                         AND coalesce(contains(sentence, x.text), false))), 0) AS n_found
  FROM annotated_records
)
SELECT corpus, sum(n_spans)::BIGINT AS n_spans, sum(n_found)::BIGINT AS n_found,
       CASE WHEN sum(n_spans) = 0 THEN NULL ELSE sum(n_found) / sum(n_spans) END AS found_share
FROM per_record
GROUP BY corpus
