-- Recognised words found anywhere in their document's final successful token reply.
WITH final AS (
  SELECT document_id, status, body,
         row_number() OVER (PARTITION BY document_id, task
                            ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS rn
  FROM api_replies WHERE task = 'pii_tokens'),
     replies AS (
  SELECT document_id, json_extract_string(body, '$.choices[0].message.content') AS reply
  FROM final
  WHERE rn = 1 AND status = 200 AND json_valid(body)
    AND json_type(body::JSON) = 'OBJECT'
    AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'),
     p AS (SELECT document_id, unnest(pages) AS pg, generate_subscripts(pages, 1) - 1 AS page
           FROM ocr_results),
     l AS (SELECT document_id, page, unnest(pg.lines) AS ln,
                  generate_subscripts(pg.lines, 1) - 1 AS line FROM p),
     w AS (SELECT document_id, page, line, unnest(ln.words) AS wd,
                  generate_subscripts(ln.words, 1) - 1 AS word FROM l)
SELECT w.document_id, CAST(page AS INTEGER) AS page, CAST(line AS INTEGER) AS line,
       CAST(word AS INTEGER) AS word, wd.text AS text
FROM w JOIN replies r ON r.document_id = w.document_id
WHERE wd IS NOT NULL AND length(wd.text) > 0 AND instr(r.reply, wd.text) > 0
