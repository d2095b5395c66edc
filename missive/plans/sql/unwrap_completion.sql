-- Each reply as its answer text or a classified error.
WITH u AS (
  SELECT request_id, document_id, task, attempt, status,
         CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body::JSON) = 'OBJECT'
                 AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') END
         END AS content
  FROM api_replies)
SELECT request_id, document_id, task, attempt,
       CASE WHEN status = 200 THEN content END AS response,
       CASE WHEN status = 200 THEN CASE WHEN content IS NULL THEN 'malformed_reply' END
            WHEN status = 429 THEN 'rate_limited'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS error
FROM u
