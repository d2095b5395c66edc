-- One request per landed image and image question, with base64 content.
SELECT f.path, p.task, p.question, p.reply_format, to_base64(f.content) AS image_base64,
       p.max_tokens
FROM inbox_files f
CROSS JOIN (SELECT DISTINCT task, question, reply_format, max_tokens FROM task_prompts
            WHERE modality = 'image') p
WHERE lower(regexp_extract(regexp_extract(f.path, '[^/]*$', 0), '\.[^.]*$', 0))
      IN ('.png', '.jpg', '.jpeg')
