-- Every transaction of customers with bucket below 10,000 (rate 0.01).
SELECT txn_id, txn_time AT TIME ZONE 'UTC' AS txn_time, user_id, amount FROM transactions WHERE CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) % 1000000 < 10000
