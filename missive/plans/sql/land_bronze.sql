-- Every landed file with its modality by extension.
SELECT path,
       CASE WHEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '\.[^.]*$', 0))
                 IN ('.txt', '.csv') THEN 'files'
            WHEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '\.[^.]*$', 0))
                 IN ('.png', '.jpg', '.jpeg') THEN 'images'
            ELSE 'unsupported' END AS modality,
       length, content
FROM inbox_files
