-- Distinct stop words among each prepared answer's whitespace tokens.
WITH p AS (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
), r AS (
  SELECT row_number() OVER () AS rid, * FROM p
), t AS (
  SELECT rid, unnest(regexp_extract_all(answer_text, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS tok FROM r
), c AS (
  SELECT t.rid, count(DISTINCT t.tok) AS n FROM t JOIN stop_words s ON t.tok = s.word GROUP BY t.rid
)
SELECT DISTINCT r.id, r.applicant_id, r.question_id, CAST(coalesce(c.n, 0) AS BIGINT) AS stop_word_ct
FROM r LEFT JOIN c ON r.rid = c.rid
