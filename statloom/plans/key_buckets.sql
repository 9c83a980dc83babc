-- Sampling bucket and 60-bit MD5 prefix of every distinct customer.
SELECT user_id, CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) % 1000000 AS bucket, CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) AS h60 FROM (SELECT DISTINCT user_id FROM transactions)
