-- Each prepared answer split on Unicode white space into non-empty tokens.
SELECT id, applicant_id, question_id,
       regexp_extract_all(answer_text, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+') AS tokens
FROM (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
)
