-- Each review's token sequence with 0-based positions.
WITH t AS (
  SELECT review_id, regexp_extract_all(lower(replace(review_text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?') AS ts
  FROM reviews WHERE review_text IS NOT NULL)
SELECT review_id, CAST(unnest(range(0, len(ts))) AS INTEGER) AS pos, unnest(ts) AS token FROM t
