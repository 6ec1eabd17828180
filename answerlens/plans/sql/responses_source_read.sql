-- Every source row with the first reason the feature jobs cannot use it.
WITH tagged AS (
  SELECT *,
         CASE WHEN answer_text IS NULL THEN 'null_text'
              WHEN answer_text = '' THEN 'empty_text'
              WHEN question_id NOT IN (94, 224, 225) THEN 'other_question' END AS pre
  FROM responses
)
SELECT id, applicant_id, question_id, answer_text, submitted_at,
       coalesce(pre, CASE WHEN row_number() OVER (
           PARTITION BY pre, id, applicant_id, question_id, trim(answer_text, ' ')
           ORDER BY submitted_at) > 1 THEN 'repeat' END) AS reason
FROM tagged
