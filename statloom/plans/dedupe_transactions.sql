-- One row per distinct txn_id.
SELECT DISTINCT ON (txn_id) txn_id, txn_time AT TIME ZONE 'UTC' AS txn_time, user_id, amount FROM transactions
