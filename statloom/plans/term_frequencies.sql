-- Per valid review: counts and shares of the vocabulary words it contains.
WITH t AS (SELECT review_id, overall, verified, regexp_extract_all(lower(replace(review_text, 'İ', 'i' || chr(775))), '[.,!?;"]|[#@]?[a-z0-9_-]+(?:''[a-z]{1,3})?') AS ts FROM reviews WHERE review_text IS NOT NULL),
vocab AS (SELECT token FROM (SELECT unnest(ts) AS token FROM t) GROUP BY token ORDER BY count(*) DESC, token LIMIT 1000),
v AS (SELECT review_id, ts FROM t WHERE len(ts) > 0 AND overall IS NOT NULL AND verified IS NOT NULL),
c AS (SELECT review_id, word, count(*) AS cnt, any_value(len(ts)) AS n_tokens
      FROM (SELECT review_id, ts, unnest(ts) AS word FROM v) WHERE word IN (SELECT token FROM vocab)
      GROUP BY review_id, word)
SELECT review_id, word, CAST(cnt AS INTEGER) AS count, CAST(n_tokens AS INTEGER) AS n_tokens, cnt / n_tokens AS x FROM c
