-- Tokens billed per task, from successful replies that report integer usage.
WITH u AS (
  SELECT task,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body::JSON) = 'OBJECT'
                 AND json_type(json_extract(body, '$.usage.prompt_tokens')) IN ('UBIGINT', 'BIGINT')
                 AND json_type(json_extract(body, '$.usage.completion_tokens')) IN ('UBIGINT', 'BIGINT')
                THEN TRUE END
         END AS billed,
         body
  FROM api_replies WHERE status = 200)
SELECT task, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(CAST(json_extract(body, '$.usage.prompt_tokens') AS BIGINT)) AS BIGINT) AS prompt_tokens,
       CAST(sum(CAST(json_extract(body, '$.usage.completion_tokens') AS BIGINT)) AS BIGINT)
         AS completion_tokens
FROM u WHERE billed
GROUP BY task
