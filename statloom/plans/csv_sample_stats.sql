-- Both samplers at rates 0.02 and 0.005 over the good lines of the CSV export.
WITH src AS (SELECT user_id, amount FROM (SELECT line_no, CAST(f[1] AS BIGINT) AS seq, CAST(f[2] AS DATE) AS day, trim(f[3], ' ') AS user_id, CAST(f[4] AS DOUBLE) AS amount
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM txn_lines)
  WHERE len(f) = 4
    AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
    AND length(trim(f[3], ' ')) > 0
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))),
k AS (SELECT user_id, CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) AS h60, count(*) OVER () AS total FROM (SELECT DISTINCT user_id FROM src)),
r AS (SELECT * FROM (VALUES (0.02, 20000), (0.005, 5000)) v(fraction, threshold)),
exact AS (
  SELECT r.fraction, k.user_id FROM r, k
  QUALIFY row_number() OVER (PARTITION BY r.fraction ORDER BY k.h60, k.user_id) <= floor(r.fraction * k.total)),
hashed AS (SELECT r.fraction, k.user_id FROM r, k WHERE k.h60 % 1000000 < r.threshold)
SELECT 'exact' AS sampler, CAST(r.fraction AS DOUBLE) AS fraction,
       CAST((SELECT count(*) FROM exact e WHERE e.fraction = r.fraction) AS BIGINT) AS keys,
       count(s.amount) AS n, avg(s.amount) AS mean, stddev_pop(s.amount) AS std
FROM r LEFT JOIN exact e ON e.fraction = r.fraction LEFT JOIN src s ON s.user_id = e.user_id
GROUP BY r.fraction
UNION ALL
SELECT 'hash', CAST(r.fraction AS DOUBLE),
       count(DISTINCT s.user_id), count(s.amount), avg(s.amount), stddev_pop(s.amount)
FROM r LEFT JOIN hashed h ON h.fraction = r.fraction LEFT JOIN src s ON s.user_id = h.user_id
GROUP BY r.fraction
