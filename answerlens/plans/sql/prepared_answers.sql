-- Answers to questions 94, 224 and 225 with U+0020-trimmed text, distinct.
SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
FROM responses
WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
