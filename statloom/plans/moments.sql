-- Count, mean and population std of all non-null amounts.
SELECT count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std FROM transactions
