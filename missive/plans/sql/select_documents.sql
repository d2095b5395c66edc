-- Stored answers of every registered document.
SELECT document_id, task, response, updated_at
FROM model_answers
WHERE document_id IN (SELECT document_id FROM doc_registry)
