-- (document, task) pairs answered at least five times.
SELECT document_id, task, CAST(count(*) AS BIGINT) AS answers, min(updated_at) AS first_at,
       max(updated_at) AS last_at, CAST(count(DISTINCT response) AS BIGINT) AS distinct_responses
FROM model_answers
GROUP BY document_id, task
HAVING count(*) >= 5
