-- Hashed sampler at rate 0.01 using each sampled customer's first transaction only.
WITH f AS (SELECT user_id, amount FROM transactions WHERE CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) % 1000000 < 10000
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_time, txn_id) = 1)
SELECT count(*) AS keys, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std FROM f
