WITH activity AS (
    SELECT document_id, max(seen_at) AS last_activity
    FROM (SELECT document_id, updated_at AS seen_at FROM doc_registry
          UNION ALL SELECT document_id, updated_at FROM model_answers
          UNION ALL SELECT document_id, requested_at FROM api_replies)
    GROUP BY document_id),
held AS (
    SELECT document_id, count(*) AS n
    FROM (SELECT document_id FROM letter_texts
          UNION ALL SELECT document_id FROM model_answers
          UNION ALL SELECT document_id FROM api_replies
          UNION ALL SELECT document_id FROM ocr_results
          UNION ALL SELECT document_id FROM page_images)
    GROUP BY document_id)
SELECT document_id, last_activity, coalesce(n, 0) AS removed_rows
FROM activity LEFT JOIN held USING (document_id)
WHERE last_activity < TIMESTAMPTZ '2024-07-01 00:00:00+00'
