-- Landed files with name, size and time.
SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name, length, modification_time
FROM inbox_files
