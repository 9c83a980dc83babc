-- Distinct customers with row counts and distinct transaction counts.
SELECT user_id, count(*) AS n_rows, count(DISTINCT txn_id) AS txns FROM transactions GROUP BY user_id
