-- Two-pass sampler at rate 0.01: the floor(0.01 x customers) smallest by (h60, user_id), all their amounts.
WITH k AS (SELECT user_id, CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) AS h60 FROM (SELECT DISTINCT user_id FROM transactions)),
s AS (SELECT user_id FROM k QUALIFY row_number() OVER (ORDER BY h60, user_id) <= floor(0.01 * (SELECT count(*) FROM k)))
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS keys, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std
FROM transactions WHERE user_id IN (SELECT user_id FROM s)
