-- The hashed sampler at rates 0.02 and 0.005 under seeds 1 to 32 (key hashed as '<seed>:<key>'):
-- spread over seeds of the sampled mean and std, beside the whole-table moments.
WITH r AS (SELECT * FROM (VALUES (0.02, 20000), (0.005, 5000)) v(fraction, threshold)),
seeds AS (SELECT range AS seed FROM range(1, 33)),
k AS (SELECT DISTINCT user_id FROM transactions),
picked AS (
  SELECT r.fraction, s.seed, k.user_id FROM r, seeds s, k
  WHERE CAST(('0x' || substr(md5(CAST(s.seed AS VARCHAR) || ':' || k.user_id), 1, 15)) AS BIGINT) % 1000000 < r.threshold),
per_seed AS (
  SELECT p.fraction, p.seed, avg(t.amount) AS mean, stddev_pop(t.amount) AS std
  FROM picked p JOIN transactions t ON t.user_id = p.user_id
  GROUP BY p.fraction, p.seed),
pop AS (SELECT avg(amount) AS pop_mean, stddev_pop(amount) AS pop_std FROM transactions)
SELECT CAST(r.fraction AS DOUBLE) AS fraction, 32 AS seeds, CAST(32 - count(ps.mean) AS BIGINT) AS empty,
       avg(ps.mean) AS mean_avg, stddev_pop(ps.mean) AS mean_sd, min(ps.mean) AS mean_min, max(ps.mean) AS mean_max,
       avg(ps.std) AS std_avg, stddev_pop(ps.std) AS std_sd, any_value(pop.pop_mean) AS pop_mean, any_value(pop.pop_std) AS pop_std
FROM r LEFT JOIN per_seed ps ON ps.fraction = r.fraction CROSS JOIN pop
GROUP BY r.fraction
