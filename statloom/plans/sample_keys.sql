-- The floor(0.01 x customers) customers with the smallest (h60, user_id).
WITH k AS (SELECT user_id, CAST(('0x' || substr(md5(user_id), 1, 15)) AS BIGINT) AS h60 FROM (SELECT DISTINCT user_id FROM transactions))
SELECT user_id, h60 FROM k
QUALIFY row_number() OVER (ORDER BY h60, user_id) <= floor(0.01 * (SELECT count(*) FROM k))
