-- Ratings surviving 25 reviewers per product, then 5 products per reviewer.
WITH r0 AS (
  SELECT reviewer_id, asin, overall AS rating, review_time, review_id FROM reviews WHERE overall IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY review_time DESC, review_id DESC) = 1),
r1 AS (SELECT * FROM r0 WHERE asin IN (SELECT asin FROM r0 GROUP BY asin HAVING count(*) >= 25)),
r AS (SELECT reviewer_id, asin, rating, CAST(round(rating * 10000) AS BIGINT) AS big_r FROM r1
      WHERE reviewer_id IN (SELECT reviewer_id FROM r1 GROUP BY reviewer_id HAVING count(*) >= 5))
SELECT asin, reviewer_id, rating FROM r
