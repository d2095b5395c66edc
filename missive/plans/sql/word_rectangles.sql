-- Integer rectangles of recognised words: first and third box corners, truncated.
WITH p AS (SELECT document_id, unnest(pages) AS pg, generate_subscripts(pages, 1) - 1 AS page
           FROM ocr_results),
     l AS (SELECT document_id, page, unnest(pg.lines) AS ln,
                  generate_subscripts(pg.lines, 1) - 1 AS line FROM p),
     w AS (SELECT document_id, page, line, unnest(ln.words) AS wd,
                  generate_subscripts(ln.words, 1) - 1 AS word FROM l)
SELECT document_id, CAST(page AS INTEGER) AS page, CAST(line AS INTEGER) AS line,
       CAST(word AS INTEGER) AS word,
       CASE WHEN len(wd.box) >= 6 THEN CAST(trunc(wd.box[1]) AS INTEGER) END AS x0,
       CASE WHEN len(wd.box) >= 6 THEN CAST(trunc(wd.box[2]) AS INTEGER) END AS y0,
       CASE WHEN len(wd.box) >= 6 THEN CAST(trunc(wd.box[5]) AS INTEGER) END AS x1,
       CASE WHEN len(wd.box) >= 6 THEN CAST(trunc(wd.box[6]) AS INTEGER) END AS y1
FROM w WHERE wd IS NOT NULL
