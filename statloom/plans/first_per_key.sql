-- Each customer's first transaction by (txn_time, txn_id).
SELECT user_id, txn_id, txn_time AT TIME ZONE 'UTC' AS txn_time, amount FROM transactions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY txn_time, txn_id) = 1
