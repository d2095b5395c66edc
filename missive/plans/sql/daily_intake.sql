-- Landed files and bytes per UTC day and modality.
WITH f AS (
  SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day,
         CASE WHEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '\.[^.]*$', 0))
                   IN ('.txt', '.csv') THEN 'files'
              WHEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '\.[^.]*$', 0))
                   IN ('.png', '.jpg', '.jpeg') THEN 'images'
              ELSE 'unsupported' END AS modality,
         length
  FROM inbox_files)
SELECT day, modality, CAST(count(*) AS BIGINT) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE length = 0) AS BIGINT) AS empty_files
FROM f GROUP BY day, modality
