-- Whole seconds from first registration to the last stored answer.
WITH reg AS (SELECT document_id, min(updated_at) AS registered_at FROM doc_registry
             WHERE updated_at IS NOT NULL GROUP BY document_id),
     ans AS (SELECT document_id, max(updated_at) AS last_answer_at FROM model_answers
             WHERE response IS NOT NULL AND updated_at IS NOT NULL GROUP BY document_id)
SELECT reg.document_id, registered_at, last_answer_at,
       CAST(trunc((epoch_us(last_answer_at) - epoch_us(registered_at)) / 1000000.0) AS BIGINT)
         AS seconds
FROM reg JOIN ans ON ans.document_id = reg.document_id
