-- Per UTC day of transaction time: the day's amount moments beside those of the hashed
-- sample at rate 0.02 (customers whose MD5 bucket is below 20000).
WITH t AS (
  SELECT CAST(txn_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, amount,
         CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) % 1000000 < 20000 AS sampled
  FROM transactions)
SELECT day, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std,
       count(DISTINCT CASE WHEN sampled THEN user_id END) AS sample_keys,
       count(CASE WHEN sampled THEN amount END) AS sample_n,
       avg(CASE WHEN sampled THEN amount END) AS sample_mean,
       stddev_pop(CASE WHEN sampled THEN amount END) AS sample_std
FROM t GROUP BY day
