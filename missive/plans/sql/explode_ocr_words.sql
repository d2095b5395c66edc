-- One row per recognised word with 0-based page, line and word positions.
WITH p AS (SELECT document_id, unnest(pages) AS pg, generate_subscripts(pages, 1) - 1 AS page
           FROM ocr_results),
     l AS (SELECT document_id, page, unnest(pg.lines) AS ln,
                  generate_subscripts(pg.lines, 1) - 1 AS line FROM p),
     w AS (SELECT document_id, page, line, unnest(ln.words) AS wd,
                  generate_subscripts(ln.words, 1) - 1 AS word FROM l)
SELECT document_id, CAST(page AS INTEGER) AS page, CAST(line AS INTEGER) AS line,
       CAST(word AS INTEGER) AS word, wd.text AS text, wd.box AS box
FROM w WHERE wd IS NOT NULL
