-- Per-document letter histogram, zero-filled for a to z.
WITH docs AS (
  SELECT doc_id, source, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '\p{L}') AS ls FROM text_records WHERE text IS NOT NULL),
present AS (
  SELECT doc_id, letter, count(*) AS n FROM (SELECT doc_id, unnest(ls) AS letter FROM docs) GROUP BY doc_id, letter),
fill AS (SELECT doc_id, unnest(string_split('abcdefghijklmnopqrstuvwxyz', '')) AS letter FROM docs),
counts AS (
  SELECT k.doc_id, k.letter, coalesce(p.n, 0) AS n
  FROM (SELECT doc_id, letter FROM present UNION SELECT doc_id, letter FROM fill) k
  LEFT JOIN present p USING (doc_id, letter))
SELECT doc_id, letter, CAST(n AS BIGINT) AS n FROM counts
