-- Reviews with a token, a rating and a verified flag.
SELECT review_id, overall AS y, CAST(verified AS INTEGER) AS z, CAST(len(ts) AS INTEGER) AS n_tokens
FROM (SELECT *, regexp_extract_all(lower(replace(review_text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?') AS ts FROM reviews WHERE review_text IS NOT NULL)
WHERE len(ts) > 0 AND overall IS NOT NULL AND verified IS NOT NULL
