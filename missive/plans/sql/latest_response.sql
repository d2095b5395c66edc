-- The current answer per (document, task): non-null first, newest, then greatest text.
WITH ranked AS (
  SELECT document_id, task, response, updated_at,
         row_number() OVER (PARTITION BY document_id, task
                            ORDER BY response IS NOT NULL DESC, updated_at DESC NULLS LAST,
                                     response DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY document_id, task) AS n_answers,
         max(updated_at) OVER (PARTITION BY document_id, task) AS newest
  FROM model_answers)
SELECT document_id, task, response,
       CASE WHEN response IS NULL THEN newest ELSE updated_at END AS updated_at,
       CAST(n_answers AS BIGINT) AS n_answers
FROM ranked WHERE rn = 1
