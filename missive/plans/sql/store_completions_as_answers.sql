-- Successful replies of the six analysis tasks as answer rows.
WITH u AS (
  SELECT document_id, task, requested_at,
         CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body::JSON) = 'OBJECT'
                 AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') END
         END AS content
  FROM api_replies
  WHERE task IN ('classification', 'pii', 'sender', 'category', 'subject', 'mask'))
SELECT document_id, task, content AS response, requested_at AS updated_at
FROM u WHERE content IS NOT NULL
