-- Occurrences of every review token.
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(replace(review_text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?')) AS token FROM reviews WHERE review_text IS NOT NULL)
GROUP BY token
