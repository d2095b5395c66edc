-- Model calls per task, UTC day and outcome.
WITH u AS (
  SELECT task, CAST(timezone('UTC', requested_at) AS DATE) AS day, status,
         CASE WHEN status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body::JSON) = 'OBJECT'
                 AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'
                THEN json_extract_string(body, '$.choices[0].message.content') END
         END AS content
  FROM api_replies)
SELECT task, day,
       CASE WHEN status = 200 THEN CASE WHEN content IS NULL THEN 'malformed_reply' ELSE 'ok' END
            WHEN status = 429 THEN 'rate_limited'
            ELSE 'http_' || CAST(status AS VARCHAR) END AS outcome,
       CAST(count(*) AS BIGINT) AS calls
FROM u GROUP BY ALL
