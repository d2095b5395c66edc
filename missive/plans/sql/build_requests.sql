-- One chat request per letter with text and per text question.
SELECT t.document_id, p.task,
       'You analyse customer letters. Reply with JSON only, without prose or Markdown.' AS system,
       p.question || chr(10) || t.text AS user_content, p.max_tokens
FROM letter_texts t
CROSS JOIN (SELECT DISTINCT task, question, max_tokens FROM task_prompts
            WHERE modality = 'text') p
WHERE t.text IS NOT NULL
