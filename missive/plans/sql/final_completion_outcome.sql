-- The settled call per (document, task): last attempt, then newest, then greatest id.
WITH u AS (
  SELECT *,
         CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body::JSON) = 'OBJECT'
                 AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') END
         END AS content,
         row_number() OVER (PARTITION BY document_id, task
                            ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY document_id, task) AS attempts,
         count(*) FILTER (WHERE status = 429) OVER (PARTITION BY document_id, task) AS rate_limited
  FROM api_replies)
SELECT document_id, task, CAST(attempts AS BIGINT) AS attempts,
       CAST(rate_limited AS BIGINT) AS rate_limited,
       CASE WHEN status = 200 THEN CASE WHEN content IS NULL THEN 'malformed_reply' ELSE 'ok' END
            WHEN status = 429 THEN 'rate_limited'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS outcome,
       CASE WHEN status = 200 THEN content END AS response
FROM u WHERE rn = 1
