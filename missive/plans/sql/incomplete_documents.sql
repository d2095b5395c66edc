-- Registered documents lacking a non-null answer for some of the six tasks.
WITH tasks(task) AS (VALUES ('category'), ('classification'), ('mask'), ('pii'), ('sender'),
                            ('subject')),
     ids AS (SELECT DISTINCT document_id FROM doc_registry),
     answered AS (SELECT DISTINCT document_id, task FROM model_answers
                  WHERE response IS NOT NULL),
     missing AS (
       SELECT ids.document_id, t.task
       FROM ids CROSS JOIN tasks t
       WHERE NOT EXISTS (SELECT 1 FROM answered a
                         WHERE a.document_id = ids.document_id AND a.task = t.task))
SELECT document_id, list(task ORDER BY task) AS missing, CAST(count(*) AS INTEGER) AS n_missing
FROM missing
GROUP BY document_id
