-- Prepared answers with their question's trimmed prompt; no prompt, no row.
WITH p AS (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
)
SELECT p.id, p.applicant_id, p.question_id, p.answer_text, trim(q.question, ' ') AS question
FROM p LEFT JOIN questions q ON p.question_id = q.question_id
WHERE q.question IS NOT NULL
