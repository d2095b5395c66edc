-- Groups of byte-identical non-empty files landed more than once.
SELECT min(path) AS first_path, CAST(count(*) AS BIGINT) AS files, min(length) AS length,
       list(path ORDER BY path) AS paths
FROM inbox_files
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) >= 2
