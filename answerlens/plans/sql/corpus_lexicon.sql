-- Lower-cased spelling tokens of English samples found in at least two samples.
WITH t AS (
  SELECT sample_id, lower(unnest(regexp_extract_all(
           regexp_replace(replace(text, '-', ' '),
                          '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'),
           '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'))) AS word
  FROM language_samples
  WHERE lang = 'en' AND text IS NOT NULL
)
SELECT word, CAST(count(DISTINCT sample_id) AS BIGINT) AS doc_count
FROM t
WHERE NOT regexp_full_match(word, '\p{N}+')
GROUP BY word
HAVING count(DISTINCT sample_id) >= 2
