-- Stored answers with Markdown fences removed from the tasks parsed as JSON.
SELECT document_id, task,
       CASE WHEN task IN ('classification', 'sender', 'category', 'subject')
            THEN replace(replace(response, '```json', ''), '```', '') ELSE response END AS response,
       updated_at
FROM model_answers
