-- The 1000 most frequent review tokens, ties by token.
WITH c AS (
  SELECT token, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(lower(replace(review_text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?')) AS token FROM reviews WHERE review_text IS NOT NULL)
  GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM c ORDER BY n DESC, token LIMIT 1000
