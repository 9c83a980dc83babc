-- Z-score of every amount within its customer.
SELECT t.txn_id, t.user_id, t.amount,
       CASE WHEN s.sd > 0 THEN (t.amount - s.m) / s.sd END AS z
FROM transactions t JOIN (SELECT user_id, avg(amount) AS m, stddev_pop(amount) AS sd FROM transactions GROUP BY user_id) s USING (user_id)
