-- Prepared answers outside each question's exact 80% training share.
WITH p AS (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY question_id
                            ORDER BY md5('200:' || CAST(id AS VARCHAR)), answer_text) AS r,
         count(*) OVER (PARTITION BY question_id) AS n
  FROM p
)
SELECT id, applicant_id, question_id, answer_text
FROM ranked
WHERE r > floor((8 * n + 5) / 10)
