-- What each table knows about every document id. Ids of any table count.
WITH ids AS (SELECT document_id FROM doc_registry UNION SELECT document_id FROM letter_texts
             UNION SELECT document_id FROM page_images UNION SELECT document_id FROM ocr_results
             UNION SELECT document_id FROM api_replies UNION SELECT document_id FROM model_answers),
     calls AS (
       SELECT document_id, task, arg_max(
                {'status': status, 'body': body},
                {'attempt': attempt, 'at': requested_at, 'id': request_id}) AS final
       FROM api_replies GROUP BY document_id, task),
     failed AS (
       SELECT document_id, count(*) AS n FROM calls
       WHERE NOT coalesce(final.status = 200 AND CASE WHEN json_valid(final.body) THEN
                          json_type(final.body::JSON) = 'OBJECT' AND
                          json_type(json_extract(final.body, '$.choices[0].message.content')) = 'VARCHAR' END, false)
       GROUP BY document_id),
     words AS (
       SELECT DISTINCT document_id
       FROM (SELECT document_id, unnest(ln.words) AS word
             FROM (SELECT document_id, unnest(page.lines) AS ln
                   FROM (SELECT document_id, unnest(pages) AS page FROM ocr_results)))
       WHERE word IS NOT NULL),
     answered AS (
       SELECT document_id, count(DISTINCT task) AS n FROM model_answers
       WHERE response IS NOT NULL AND task IN ('classification', 'pii', 'sender', 'category', 'subject', 'mask')
       GROUP BY document_id)
SELECT document_id,
       document_id IN (SELECT document_id FROM doc_registry) AS registered,
       document_id IN (SELECT document_id FROM letter_texts WHERE text <> '') AS has_text,
       document_id IN (SELECT document_id FROM page_images WHERE image.height > 0) AS has_image,
       document_id IN (SELECT document_id FROM words) AS has_words,
       coalesce(failed.n, 0) AS failed_calls,
       CAST(coalesce(answered.n, 0) AS INTEGER) AS answered
FROM ids LEFT JOIN failed USING (document_id) LEFT JOIN answered USING (document_id)
