-- Status of every registered document from the answers stored for it.
WITH ids AS (SELECT DISTINCT document_id FROM doc_registry),
     six AS (SELECT * FROM model_answers
             WHERE task IN ('classification', 'pii', 'sender', 'category', 'subject', 'mask')),
     per_doc AS (
       SELECT document_id,
              count(DISTINCT CASE WHEN response IS NOT NULL THEN task END) AS answered
       FROM six GROUP BY document_id)
SELECT ids.document_id, CAST(coalesce(p.answered, 0) AS INTEGER) AS answered,
       CASE WHEN p.document_id IS NULL THEN 'unprocessed'
            WHEN p.answered = 6 THEN 'processed' ELSE 'failed' END AS status
FROM ids LEFT JOIN per_doc p ON p.document_id = ids.document_id
