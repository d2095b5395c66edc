-- One registry row per document id: newest, then greatest path and extension.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY document_id
                               ORDER BY updated_at DESC NULLS LAST, document_path DESC NULLS LAST,
                                        document_extension DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY document_id) AS copies
  FROM doc_registry)
SELECT document_id, document_path, document_extension, updated_at, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
