-- Per customer: count, mean and population std of non-null amounts.
SELECT user_id, count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std FROM transactions GROUP BY user_id
