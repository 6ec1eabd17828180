-- Each hyphen between two ASCII letters replaced by a space, left to right, no overlap.
SELECT id, applicant_id, question_id,
       regexp_replace(answer_text, '([A-Za-z])-([A-Za-z])', '\1 \2', 'g') AS text
FROM (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
)
