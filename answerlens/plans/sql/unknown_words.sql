-- Distinct lower-cased spelling tokens of each answer that no lexicon word matches.
WITH p AS (
  SELECT DISTINCT id, applicant_id, question_id, trim(answer_text, ' ') AS answer_text
  FROM responses
  WHERE answer_text IS NOT NULL AND answer_text <> '' AND question_id IN (94, 224, 225)
), r AS (
  SELECT row_number() OVER () AS rid, * FROM p
), t AS (
  SELECT rid, lower(unnest(regexp_extract_all(
           regexp_replace(replace(answer_text, '-', ' '),
                          '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
           '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'))) AS w
  FROM r
), u AS (
  SELECT rid, list_sort(list(DISTINCT w)) AS misspelled
  FROM t
  WHERE NOT regexp_full_match(w, '\p{N}+')
    AND w NOT IN (SELECT lower(word) FROM lexicon WHERE word IS NOT NULL)
  GROUP BY rid
)
SELECT DISTINCT r.id, r.applicant_id, r.question_id,
       coalesce(u.misspelled, CAST([] AS VARCHAR[])) AS misspelled,
       CAST(len(coalesce(u.misspelled, CAST([] AS VARCHAR[]))) AS BIGINT) AS misspelled_ct
FROM r LEFT JOIN u ON r.rid = u.rid
